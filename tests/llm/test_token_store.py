"""Wavelet-matrix token files: exact round trip, queries against a plain list, encoding as the library's."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from ratekit.llm import token_store
from ratekit.llm.corpus import tokenizer_path
from ratekit.llm.token_store import WaveletShard, WordEncoder, read_token_store, write_shard, write_token_store

# Made up for the test: odd spacing, accents, marks, special strings and scripts.
TEXTS = [
    "", None, " ", "The Thing. the, thing.,", "Été ÉTÉ ßa İx ΣΣ oΣ a\x1cb\x85c\xa0d",
    "don't we'll x's 'S 12 345 a1b2", "<|endoftext|> a <|ENDOFTEXT|> B", "你好 \U0001f600 á\ń", "word " * 3000, "Āa āa.",
]


def test_queries_match_a_plain_list():
    rng = np.random.default_rng(3)
    for tokens in (rng.integers(0, 300, 5000), np.zeros(9, int), np.zeros(0, int), np.array([70000, 1, 70000])):
        file = io.BytesIO()
        write_shard(file, tokens.astype(np.uint32), [5], np.array([0]))
        shard, plain = WaveletShard(file), tokens.tolist()
        assert shard.tokens().tolist() == plain
        for i in range(0, len(plain), 97):
            assert shard.access(i) == plain[i]
            assert shard.count(plain[i], 0, i) == plain[:i].count(plain[i])
            assert shard.locate(plain[i], plain[:i].count(plain[i])) == i
        assert shard.count(299_999) == 0


def test_ids_are_parted_and_merged_across_blocks(monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 4)
    for n in (31, 32, 33, 1000):
        tokens, file = np.random.default_rng(n).integers(0, 70000, n), io.BytesIO()
        write_shard(file, tokens.astype(np.uint32), [5], np.array([0]))
        shard = WaveletShard(file)
        assert shard.tokens().tolist() == tokens.tolist() == [shard.access(i) for i in range(n)]


def test_words_encode_as_the_whole_text_does():
    path = tokenizer_path("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), [t or "" for t in TEXTS]
    found = [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(path).encode(texts)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_store_returns_every_document_in_order(spark, tmp_path):
    rows = [(i * 7 % 10, t, "x") for i, t in enumerate(TEXTS)] + [(None, "null id", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    path = tokenizer_path("word_bpe_49k.json")
    files = write_token_store(docs, str(tmp_path), path, 2, shard_tokens=50)
    assert files.count() > 1 and all(os.path.exists(f.path) for f in files.collect())
    found = read_token_store(files).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(found) == len(expected)
    for row, (doc_id, text, _) in zip(found, expected):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = write_token_store(docs, str(tmp_path), tokenizer_path("word_bpe_49k.json"), 2)
    assert read_token_store(files).count() == 0
