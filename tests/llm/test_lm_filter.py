"""Language-model scores: exact base scores, rounded counts from the filter, gain on held-out texts."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratekit.llm.lm_filter import BASE, build_filter, document_scores, numbered_tokens, score_texts, tokens


def test_filter_returns_rounded_counts(spark):
    rng = np.random.default_rng(2)
    pairs = np.unique(rng.integers(1, 1 << 60, 3000))
    levels = rng.integers(1, 9, len(pairs))
    table = spark.createDataFrame(list(zip(pairs.tolist(), levels.tolist())), "key long, level int")
    found = build_filter(table, 2.0)
    got = found.counts(pairs)
    expected = 2.0 * BASE ** (levels - 1.0)
    assert (got >= expected - 1e-9).all() and np.mean(np.isclose(got, expected)) > 0.98
    assert np.mean(found.counts(rng.integers(1, 1 << 60, 20000)) > 0) < 0.02
    assert build_filter(table.limit(0), 2.0).counts(pairs).sum() == 0


def test_numbered_tokens_are_the_tokens_of_each_text():
    texts = [None, "", " \n ", "\x0bA b\x1c  c\x85d e\r\n\u00c9 \u00e9", "b", None, "a\tB "]
    words, places, sizes = numbered_tokens(pa.array(texts, pa.string()))
    assert [words[i] for i in places] == ["\n", *(w for t in texts for w in tokens(t))]
    assert sizes.tolist() == [len(tokens(t)) for t in texts] and len(set(words)) == len(words)


def test_long_texts_are_split_without_an_object_for_each_word():
    text = pa.array(["some words that return " * 50_000])
    tracemalloc.start()
    _, places, _ = numbered_tokens(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(places) == 200_002 and peak < 40 * len(places)


def test_base_scores_match_plain_counts(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    training = Counter(w for d, t in docs if zlib.crc32(str(d).encode()) % 7 != 2 for w in tokens(t))
    n, v = sum(training.values()), len(training)
    found = {r.doc_id: r for r in document_scores(spark, sf0001).collect()}
    assert len(found) == len(docs)
    for doc_id, text in docs:
        row, words = found[doc_id], tokens(text)
        base = sum(math.log10((training[w] + 1) / (n + v + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(training[w] > 0 for w in words), n)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0


def test_word_order_raises_held_out_scores(spark):
    rng = random.Random(3)
    follows = {i: rng.sample(range(60), 2) for i in range(60)}

    def text():
        word, out = rng.randrange(60), []
        for _ in range(300):
            out.append(f"w{word}")
            word = rng.choice(follows[word])
        return " ".join(out)

    rows = [(i, text()) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(docs.filter("doc_id >= 350"), docs.filter("doc_id < 350")).collect()
    # Two followers each: about 0.3 a token where the word alone gives 1.8.
    assert len(found) == 50 and all(r.score > r.base_score * 0.25 for r in found)


def rounded(n):
    """A count as the filter gives it back: the highest step of its scale that is not above it."""
    return 2.0 * BASE ** math.floor(math.log(n / 2) / math.log(BASE) + 1e-9) if n >= 2 else 0.0


def test_model_scores_match_the_plain_formula(spark):
    # Made-up texts in which the next word is one of two.
    rng = random.Random(5)
    texts = [" ".join(rng.choice(("a", "b")) + str(i % 3) for i in range(rng.randint(1, 60))) for _ in range(60)]
    texts += ["only once", "", None]
    words = [["\n", *tokens(t)] for t in texts]
    single = Counter(w for t in words for w in t[1:])
    pairs = Counter(p for t in words for p in zip(t, t[1:]) if len(t) > 2)
    stored = {p: n for p, n in pairs.items() if n >= 2}
    everything = sum(single.values()) + len(single) + 1

    def probability(left, right):
        followers = [n for (first, _), n in stored.items() if first == left]
        weight = max(1.0, rounded(len(followers)))
        base = (rounded(single[right]) + 1) / everything
        return (rounded(stored.get((left, right), 0)) + weight * base) / (rounded(sum(followers)) + weight)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in score_texts(docs, docs).collect():
        text = words[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(text, text[1:])), abs=1e-6)


def test_rare_pairs_count_in_a_large_corpus(spark):
    # Made-up texts: two words seen together three times among millions of others.
    rows = [(i, "filler " * 500_000) for i in range(8)] + [(8 + i, "alpha beta") for i in range(3)]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    docs = spark.createDataFrame([(1, "x alpha beta"), (2, "x beta alpha")], "doc_id long, text string")
    seen, turned = sorted(score_texts(docs, training).collect(), key=lambda r: r.doc_id)
    assert seen.base_score == pytest.approx(turned.base_score) and seen.score > turned.score + 2


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, 1.0), (2, "", 1.0), (None, "New words", 1.0), (1, None, 1.0), (3, "\n a \x0b", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = score_texts(docs, docs.limit(0)).collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 1, 2, 3] and all(r.base_score == 0 for r in found)
    assert score_texts(docs.limit(0), docs).count() == 0
    assert all(r.n_known == r.n_tokens for r in score_texts(docs, docs).collect())
