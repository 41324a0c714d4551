"""Encode texts with a merge-type SentencePiece vocabulary, and decode them.

Adjacent symbol pairs that form a piece wait in an agenda ordered by score,
leftmost first among equals; the best pair merges and offers its new
neighbours, until no pair is left.  No piece continues past a space mark or
holds a line break, so a text falls into segments that never affect each
other: each distinct segment is merged once per task, and in every batch the
new segments are checked against the sentencepiece library.

Words of the same length keep their agendas as the rows of one matrix, and
every step merges the best pair of each row; a long or unusual segment has a
heap of its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import (
    Memo, distinct_words, joined_ids, read_corpus, size_slices, text_slices, tidy, tokenizer_path,
)

SPACE = "▁"
_LONG, _NEVER = 40, np.iinfo(np.int32).max
#: Characters of new segments that the library encodes at once, one segment to a line.
_CHECKED = 500
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")


def split_segments(text: str) -> list[str]:
    """Parts of a normalised text that never merge with each other."""
    if SPACE * 2 in text or " " in text:
        return _SEGMENT.findall(text)
    # Without runs of spaces a plain split gives the same parts sooner, but for line breaks one by one.
    return list(filter(None, text.replace(SPACE, f" {SPACE}").replace("\n", " \n ").split(" ")))


class PieceEncoder:
    """Encoder for one model file; refuses vocabularies for which cutting at spaces or line breaks is not exact."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=path)
        ids = range(sp.get_piece_size())
        special = [i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)]
        pieces = {sp.id_to_piece(i): i for i in set(ids).difference(special)}
        self.ids = {piece: np.array([i], "<i4").tobytes() for piece, i in pieces.items()}
        self.order = {piece: -sp.get_score(i) for piece, i in pieces.items()}
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): np.array([i], "<i4").tobytes() for i in special if sp.is_byte(i)}
        longer = [p for p in pieces if len(p) > 1]
        if len(self.bytes) < 256 or any(sp.is_unused(i) for i in ids):
            raise ValueError("the vocabulary must have all byte pieces and no unused ones")
        if any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in longer):
            raise ValueError("a piece continues past a space or a line break")
        # A text's ids after a line break, and those of a further line break.
        self.guard = np.array(sp.encode("\n"), "<i4").tobytes()
        self.line_break = np.array(sp.encode("\n\n"), "<i4").tobytes()[len(self.guard) :]
        self._pair_table(pieces)
        self.forget()

    def forget(self) -> None:
        """Start with no known segments, which frees the memory of all results."""
        self.memo = Memo(self._segments, limit=500_000)

    def _pair_table(self, pieces: dict[str, int]) -> None:
        """All pairs of pieces that form a piece: sorted keys, the piece, and its place in the order of scores."""
        places = {score: i for i, score in enumerate(sorted(set(self.order.values())))}
        self.pair_base = max(pieces.values()) + 1
        pairs = sorted(
            (pieces[p[:i]] * self.pair_base + pieces[p[i:]], pieces[p], places[self.order[p]])
            for p in pieces for i in range(1, len(p)) if p[:i] in pieces and p[i:] in pieces
        )
        keys, formed, place = np.array(pairs or [(-1, 0, 0)], np.int64).T
        self.pair_keys, self.pair_formed = keys.copy(), formed.astype(np.int32)
        self.pair_place = np.append(place, _NEVER).astype(np.int32)
        self.letters = {p for p in pieces if len(p) == 1}
        self.letter_ids = np.zeros(max(map(ord, self.letters)) + 1, np.int32)
        for letter in self.letters:
            self.letter_ids[ord(letter)] = pieces[letter]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index into the pair table, or -1 where the two form no piece."""
        keys = left.astype(np.int64) * self.pair_base + right
        at = np.searchsorted(self.pair_keys, keys)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == keys, at, -1)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of words of one length whose letters are all pieces, one agenda per row."""
        m, n = len(words), len(words[0])
        symbols = self.letter_ids[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].reshape(m, n)
        done, lengths = symbols.copy(), np.full(m, n)
        pairs = self._pairs(symbols[:, :-1], symbols[:, 1:])
        rows, columns = np.arange(m), np.arange(n)
        while n > 1 and len(rows):
            place = self.pair_place[pairs]
            best = place.argmin(axis=1)
            open_rows = place[np.arange(len(rows)), best] != _NEVER
            closed = rows[~open_rows]
            done[closed, :n], lengths[closed] = symbols[~open_rows], n
            rows, symbols, pairs, best = rows[open_rows], symbols[open_rows], pairs[open_rows], best[open_rows]
            each, n = np.arange(len(rows)), n - 1
            formed = self.pair_formed[pairs[each, best]]
            # Close the gap that the merged pair leaves, then look up its two new neighbours.
            later = columns[:n] > best[:, None]
            symbols = np.where(later, symbols[:, 1:], symbols[:, :-1])
            symbols[each, best] = formed
            pairs = np.where(later[:, : n - 1], pairs[:, 1:], pairs[:, :-1])
            for has, at in ((best > 0, best - 1), (best < n - 1, best)):
                r, c = each[has], at[has]
                pairs[r, c] = self._pairs(symbols[r, c], symbols[r, c + 1])
        if len(rows):
            done[rows, :1], lengths[rows] = symbols[:, :1], 1
        width, data = 4 * done.shape[1], done.astype("<i4").tobytes()
        return [data[i * width : i * width + 4 * k] for i, k in enumerate(lengths.tolist())]

    def merge(self, segment: str) -> list[str]:
        """The pieces of ``segment``, merged in the order of the agenda."""
        symbols, order = list(segment), self.order
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [
            (order[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in order
        ]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != piece:
                continue  # one of the two has merged with another neighbour since
            symbols[i], symbols[j] = piece, ""
            k, h = after[j], before[i]
            after[i] = k
            if k < n:
                before[k] = i
                if (pair := piece + symbols[k]) in order:
                    heappush(agenda, (order[pair], i, pair))
            if h >= 0 and (pair := symbols[h] + piece) in order:
                heappush(agenda, (order[pair], h, pair))
        return [s for s in symbols if s]

    def _segments(self, segments: list[str]) -> list[bytes]:
        by_length, ids, fallback = defaultdict(list), {}, self.bytes
        for s in segments:
            if len(s) <= _LONG and self.letters.issuperset(s):
                by_length[len(s)].append(s)
            else:
                ids[s] = b"".join(
                    self.ids[p] if p in self.ids else b"".join(map(fallback.__getitem__, p.encode()))
                    for p in self.merge(s)
                )
        for words in by_length.values():
            for at in range(0, len(words), 50_000):
                part = words[at : at + 50_000]
                ids.update(zip(part, self.merge_words(part)))
        found = [ids[s] for s in segments]
        # A line break in front keeps the library from adding a space mark to the segment itself.
        for a, b in text_slices(segments, _CHECKED):
            theirs = self.library.encode("\n" + "\n".join(segments[a:b]), num_threads=1)
            if self.guard + self.line_break.join(found[a:b]) != np.array(theirs, "<i4").tobytes():
                raise ValueError("the sentencepiece library encodes some of these words differently")
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids per text, without begin or end ids."""
        segments = [split_segments(t) for t in self.library.normalize(texts)] if texts else []
        distinct, place, sizes = distinct_words(pa.array(segments, pa.list_(pa.string())))
        ids = self.memo.learn([distinct])
        return joined_ids(list(map(ids, distinct)), place, sizes)


@lru_cache(maxsize=1)
def _encoder(model: str) -> PieceEncoder:
    """The encoder of a worker process, which builds its tables once for all its tasks."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ``ids`` (array of int) and ``decoded`` (the text that the ids give back) per row of ``docs``.

    A NULL text is an empty one, which has no ids.  Repeated rows and NULL
    doc_ids are kept; other columns are dropped.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            column = batch.column("text")
            # Short slices, as lists of ids take many times a text's memory.
            for a, b in size_slices(pc.binary_length(column).fill_null(0).to_pylist(), 1_000_000):
                ids = encoder.encode([t or "" for t in column.slice(a, b - a).to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                decoded = encoder.library.decode([x.tolist() for x in ids], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )
        # The results take most of the memory, which is then free for whatever the worker does next.
        encoder.forget()

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(tidy(encode), "doc_id long, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encode_pieces(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode all documents with a SentencePiece model; returns counts and digests."""
    return piece_digests(read_corpus(spark, data_dir), model or tokenizer_path("piece_bpe_32k.model"))
