"""Benchmark passages in documents: planted edits against exact distances, recall, clean texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ratekit.llm.decontamination import BenchmarkIndex, benchmark_matches, edit_distance, without_benchmark_texts

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(1, 6))) for _ in range(3000)]
COMMON = WORDS[:20]


def _text(n):
    return [RNG.choice(COMMON if RNG.random() < 0.4 else WORDS) for _ in range(n)]


def _edited(words, edits):
    words = list(words)
    for _ in range(edits):
        i = RNG.randrange(len(words))
        kind = RNG.randrange(3)
        words[i : i + (kind > 0)] = [RNG.choice(WORDS)] if kind < 2 else []
    return words


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_matches_the_plain_recurrence():
    for _ in range(200):
        a = [RNG.randrange(4) for _ in range(RNG.randrange(9))]
        b = [RNG.randrange(4) for _ in range(RNG.randrange(9))]
        assert edit_distance(np.array(a), np.array(b), 4) == min(_distance(a, b), 5)


def test_recall_on_edited_passages_and_none_in_clean_texts():
    items = [_text(RNG.randint(12, 60)) for _ in range(60)]
    index = BenchmarkIndex([(i, " ".join(w)) for i, w in enumerate(items)])
    texts, planted = [], set()
    for i, item in enumerate(items):
        for _ in range(4):
            passage = _edited(item, RNG.randint(0, index.allowed(len(item))))
            planted.add((len(texts), i))
            texts.append(" ".join([*_text(RNG.randint(0, 90)), *passage, *_text(RNG.randint(0, 90))]).title())
    clean = range(len(texts), len(texts) + 300)
    texts += [" ".join(_text(400)) for _ in clean]
    found = index.find(texts)
    for text, k, first, n, edits in found:
        assert edits == _distance(texts[text].lower().split()[first : first + n], items[k]) <= index.allowed(len(items[k]))
    pairs = {(t, k) for t, k, *_ in found}
    assert len(pairs & planted) >= 0.98 * len(planted)
    assert pairs <= planted


def test_passages_longer_and_shorter_than_the_item():
    items = [_text(20) for _ in range(30)]
    index = BenchmarkIndex([(i, " ".join(w)) for i, w in enumerate(items)])
    for passage in (lambda w: [*w[:10], "new1", "new2", "new3", *w[10:]], lambda w: [*w[:9], *w[12:]]):
        found = index.find([" ".join([*_text(40), *passage(w), *_text(40)]) for w in items])
        assert {(t, k) for t, k, *_ in found} == {(i, i) for i in range(30)}
        assert all(edits <= 3 for *_, edits in found)


@pytest.mark.parametrize("n", [25, 60, 100, 200, 400])
def test_recall_at_every_length_with_all_allowed_edits_of_one_kind(n):
    items = [_text(n) for _ in range(40)]
    index = BenchmarkIndex([(i, " ".join(w)) for i, w in enumerate(items)])
    edits = index.allowed(n)
    places = [round((i + 0.5) * n / edits) for i in range(edits)]
    kinds = {
        "inserted": lambda w: [x for i, word in enumerate(w) for x in ([f"new{i}", word] if i in places else [word])],
        "deleted": lambda w: [word for i, word in enumerate(w) if i not in places],
        "replaced": lambda w: [f"new{i}" if i in places else word for i, word in enumerate(w)],
    }
    found = {}
    for kind, edit in kinds.items():
        texts = [" ".join([*_text(50), *edit(item), *_text(50)]) for item in items]
        found[kind] = len({(t, k) for t, k, *_ in index.find(texts) if t == k}) / len(items)
    assert sum(found.values()) / 3 >= 0.99 and min(found.values()) >= 0.97, found


def test_a_text_that_repeats_an_item_over_and_over():
    item = " ".join(_text(40))
    index = BenchmarkIndex([(0, item), (1, " ".join(_text(300)))])
    ((text, k, _, n, edits),) = index.find([f"{item} " * 1500])
    assert (text, k, n, edits) == (0, 0, 40, 0)


def test_tables_with_odd_rows(spark):
    item = "One two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, item, 0), (3, item, 0), (None, f"x {item.upper()} y", 0), (4, "one two three", 0)],
        "doc_id long, text string, item_id int",
    )
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (None, " ")], "item_id long, text string")
    found = sorted(map(tuple, benchmark_matches(docs, benchmark).collect()), key=str)
    assert found == [(3, 7, 0, 10, 0), (3, 7, 0, 10, 0), (None, 7, 1, 10, 0)]
    assert {r.doc_id for r in without_benchmark_texts(docs, benchmark).collect()} == {1, 2, 4}
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
