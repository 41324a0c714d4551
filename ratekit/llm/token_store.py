"""Token ids in wavelet-matrix files: one compressed file answers access, count and occurrence queries.

A file holds one shard's token ids as bit-planes, highest bit first.  After
each plane the ids are parted by that bit, zeros first and both halves in
order (the wavelet matrix), so the position of an id in the next plane is a
rank in this one.  Planes are cut into blocks, compressed one by one; the
directory at the end of the file keeps each block's place and the ones before
it, so a query inflates a few blocks only.

Layout: blocks, compressed directory (JSON), its length (8 bytes, little
endian), ``MAGIC``.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.llm.corpus import Memo, open_shared, read_corpus, spread, text_slices, tokenizer_path
from ratekit.session import new_output_dir, stored

MAGIC = b"WVMTRX01"
BLOCK_BYTES = 1 << 16

# ---------------------------------------------------------------- the file format


def write_shard(sink, tokens: np.ndarray, doc_ids: list[int | None], starts: np.ndarray) -> None:
    """Write ``tokens`` and the documents' ids and start positions to the binary file ``sink``."""
    width = max(1, int(tokens.max(initial=0)).bit_length())
    ids = tokens.astype(np.uint16 if width <= 16 else np.uint32)
    compress = zstandard.ZstdCompressor(level=1).compress
    planes, place = [], 0
    for bit in reversed(range(width)):
        blocks, before, zeros, ones = [], 0, [ids[:0]], []
        # A block's ids fit in the processor's cache, and positions part them faster than masks do.
        for at in range(0, len(ids), 8 * BLOCK_BYTES):
            part = ids[at : at + 8 * BLOCK_BYTES]
            bits = (part & ids.dtype.type(1 << bit)) != 0
            data = compress(np.packbits(bits).tobytes())
            sink.write(data)
            blocks.append([place, len(data), before])
            place += len(data)
            zeros.append(part[np.flatnonzero(~bits)])
            ones.append(part[np.flatnonzero(bits)])
            before += len(ones[-1])
        planes.append({"zeros": len(ids) - before, "blocks": blocks})
        ids = np.concatenate(zeros + ones)
    directory = {"tokens": len(ids), "planes": planes, "doc_ids": doc_ids, "starts": starts.tolist()}
    data = compress(json.dumps(directory).encode())
    sink.write(data)
    sink.write(len(data).to_bytes(8, "little") + MAGIC)


class WaveletShard:
    """Queries on one shard file; ``source`` is a seekable binary file."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.seek(0, os.SEEK_END)
        source.seek(size - 16)
        tail = source.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a wavelet-matrix token file")
        length = int.from_bytes(tail[:8], "little")
        source.seek(size - 16 - length)
        directory = json.loads(zstandard.ZstdDecompressor().decompress(source.read(length)))
        self.n, self.planes = directory["tokens"], directory["planes"]
        self.doc_ids, self.starts = directory["doc_ids"], np.array(directory["starts"], np.int64)
        self._block = lru_cache(maxsize=256)(self._read_block)

    def _read_block(self, plane: int, block: int) -> np.ndarray:
        place, length, _ = self.planes[plane]["blocks"][block]
        self.source.seek(place)
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(self.source.read(length)), np.uint8)

    def _bit(self, plane: int, i: int) -> int:
        byte = self._block(plane, i // 8 // BLOCK_BYTES)[i // 8 % BLOCK_BYTES]
        return int(byte) >> (7 - i % 8) & 1

    def _ones(self, plane: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        blocks = self.planes[plane]["blocks"]
        if i >= self.n:
            return self.n - self.planes[plane]["zeros"]
        block, byte = divmod(i // 8, BLOCK_BYTES)
        raw = self._block(plane, block)
        partial = (int(raw[byte]) >> (8 - i % 8)).bit_count()
        return blocks[block][2] + int(np.bitwise_count(raw[:byte]).sum()) + partial

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` of a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(plane, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for plane, about in enumerate(self.planes):
            bit, ones = self._bit(plane, i), self._ones(plane, i)
            token = token << 1 | bit
            i = about["zeros"] + ones if bit else i - ones
        return token

    def _interval(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for plane, about in enumerate(self.planes):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                start, end = about["zeros"] + a, about["zeros"] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs at positions from ``start`` to before ``end``."""
        low, high = self._interval(token, start, self.n if end is None else end)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``token``."""
        low, high = self._interval(token, 0, self.n)
        if not 0 <= k < high - low:
            raise IndexError("no such occurrence")
        i = low + k
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            i = self._select(plane, bit, i - self.planes[plane]["zeros"] if bit else i)
        return i

    def tokens(self) -> np.ndarray:
        """All token ids in order, rebuilt plane by plane from the lowest bit up."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in reversed(range(len(self.planes))):
            about, above = self.planes[plane], np.empty_like(ids)
            value = ids.dtype.type(1 << (len(self.planes) - 1 - plane))
            for block, (_, _, before) in enumerate(about["blocks"]):
                start = block * 8 * BLOCK_BYTES
                part = above[start : start + 8 * BLOCK_BYTES]
                bits = np.unpackbits(self._read_block(plane, block), count=len(part)).view(bool)
                zeros, ones = np.flatnonzero(~bits), np.flatnonzero(bits)
                part[zeros] = ids[start - before :][: len(zeros)]
                part[ones] = ids[about["zeros"] + before :][: len(ones)] | value
            ids = above
        return ids


# ---------------------------------------------------------------- encoding

#: Lower-case Latin words, also with ASCII marks after them, need no normalisation.
_PLAIN = re.compile(r"([a-zß-öø-ɏ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Token ids (little-endian 32-bit) of the words of a text, by a tokenizer that drops white space.

    White space separates words in such a vocabulary, so a text's ids are its
    words' ids in a row.  Plain Latin words go straight to the library's
    model, all others through its whole pipeline.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.memo = Memo(self._encode, limit=1_000_000)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.marks = lru_cache(maxsize=4096)(self._whole)

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode(self, words: list[str]) -> list[bytes]:
        stems, out = {}, []
        for word in words:
            plain = _PLAIN.fullmatch(word)
            if plain and (word.isascii() or word.lower() == word and unicodedata.is_normalized("NFC", word)):
                stem, marks = plain.groups()
                # A word is met with and without marks; its letters are encoded once.
                ids = self.memo.known.get(stem) or stems.get(stem)
                if ids is None:
                    ids = stems[stem] = self._letters(stem)
                out.append(ids + self.marks(marks) if marks else ids)
            else:
                out.append(self._whole(word) if word else b"")
        return out

    def _letters(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[t.id] for t in self.tokenizer.model.tokenize(letters)])

    def encode(self, texts: list[str]) -> list[bytes]:
        # A special token's string counts only as written, so texts with "<|" keep their capitals.
        lowered = [t if "<|" in t else t.encode().lower().decode() for t in texts]
        words = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in lowered]
        ids = self.memo.learn(words)
        return [b"".join(map(ids, w)) for w in words]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


# ---------------------------------------------------------------- the operator

MANIFEST = "part int, file int, path string, n_tokens long"


def write_token_store(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_tokens: int = 1 << 22
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shard files under ``folder`` in ascending doc_id order.

    Every document is followed by ``end_id``.  A NULL text is an empty one; a
    NULL doc_id sorts first; rows with the same doc_id follow each other in
    the order of their texts.  Files close at the first document end past ``shard_tokens``.
    Returns the list of files (``MANIFEST``), in order of part and file.  Only
    listed files count: a task that is run again writes files of its own.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), _encoder(tokenizer)
        end, pending, doc_ids, files, size = int(end_id).to_bytes(4, "little"), [], [], [], 0

        def close() -> None:
            nonlocal pending, doc_ids, size
            path = f"{folder}/shard-{part:06d}-{len(files):04d}-{uuid.uuid4().hex[:8]}.wvm"
            lengths = np.array([len(p) // 4 for p in pending], np.int64)
            with open_shared(path, "wb") as sink:
                write_shard(sink, np.frombuffer(b"".join(pending), "<u4"), doc_ids, np.cumsum(lengths) - lengths)
            files.append((part, len(files), path, size))
            pending, doc_ids, size = [], [], 0

        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            known = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for a, b in text_slices(texts):
                for doc_id, ids in zip(known[a:b], encoder.encode(texts[a:b])):
                    pending.append(ids + end)
                    doc_ids.append(doc_id)
                    size += len(ids) // 4 + 1
                    if size >= shard_tokens:
                        close()
        if pending:
            close()
        yield pd.DataFrame(files, columns=["part", "file", "path", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInPandas(write, MANIFEST), "token_files")


def read_token_store(files: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start, n_tokens and the crc32 of its ids.

    ``start`` counts the ids of all documents before it in the whole store.
    """
    order = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"]):
                with open_shared(path) as source:
                    shard = WaveletShard(source)
                    data = memoryview(shard.tokens().astype("<u4")).cast("B")
                ends = np.append(shard.starts[1:], shard.n)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(shard.doc_ids, "Int64"),
                        "start": shard.starts + first,
                        "n_tokens": ends - shard.starts,
                        "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(shard.starts, ends)],
                    }
                )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return spread(placed.select("path", "first")).mapInPandas(read, schema)


def document_token_store(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2
) -> DataFrame:
    """Store all documents' token ids in wavelet-matrix files; returns each document as read back."""
    folder = new_output_dir(spark, "token_store")
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    files = write_token_store(read_corpus(spark, data_dir), folder, path, end_id)
    return read_token_store(files)
