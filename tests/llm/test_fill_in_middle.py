"""Fill-in-the-middle texts against plain string slicing, and back to the original texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from corpus_sql import corpus_rows
from hypothesis import given, settings
from hypothesis import strategies as st

from ratekit.llm.fill_in_middle import (
    DOCUMENT_FILL_IN_MIDDLE_SQL, MIDDLE, PREFIX, SUFFIX, UnitIndex, WaveletMatrix, document_fill_in_middle,
    fill_in_middle, restored_text,
)

# Made up for the test: empty and long texts, marks inside texts and half marks at likely cuts.
TEXTS = [
    None, "", "x", "é", "  \n a b\n\nc ", "has <P> inside", "has <M>", "<S", "S><<P", "\U0001f600é你" * 50,
    "word " * 60_000, "<<<<SSS>>>>MMM<", "\0\n\r\n",
] * 12


def expected_row(doc_id, text):
    """The same rearrangement by slicing Python strings."""
    text, key = text or "", "" if doc_id is None else str(doc_id)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text


def test_every_text_is_cut_as_drawn_and_restored(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash"), (3, "é", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("restored", restored_text())
    expected = [expected_row(doc_id, text) for doc_id, text, _ in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("units, begins", [("words", r"(?<!\S)\S"), ("lines", r"(?<![^\n])[\s\S]")])
def test_other_units_are_never_split(spark, units, begins):
    text = " One two,\n\nthree  é four\nfive six "
    starts = [m.start() for m in re.finditer(begins, text)]
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    for row in fill_in_middle(docs, units).withColumn("restored", restored_text()).collect():
        assert (row.n, row.restored) == (len(starts), text)
        if row.form != "plain":
            for cut in (row.prefix_chars, row.prefix_chars + row.middle_chars):
                assert cut in (0, len(text), *starts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_reference_sql(spark, data_root, folder):
    found = document_fill_in_middle(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, found), key=str) == corpus_rows(f"{data_root}/{folder}", DOCUMENT_FILL_IN_MIDDLE_SQL)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=300))
def test_ranks(values):
    matrix = WaveletMatrix(np.array(values, np.uint8))
    ends = np.arange(len(values) + 1)
    for value in range(5):
        assert matrix.rank(value, ends).tolist() == [values[:end].count(value) for end in ends]


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="ab é\n😀", max_size=40))
def test_cuts_between_characters(text):
    data = b"\n" + text.encode()
    cuts = np.arange(len(text) + 1)
    start, end = np.full(len(cuts), 1), np.full(len(cuts), len(data))
    found = UnitIndex(data, "characters").cut(start, end, cuts)
    assert found.tolist() == [1 + len(text[:cut].encode()) for cut in cuts]
