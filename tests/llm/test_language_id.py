"""Language filters: held-out accuracy on the documents, exact membership, odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratekit.llm.language_id import LanguageFilters, document_languages, identify_languages, text_grams


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held > 0.98
    assert found.filter("score < 0 or score > 1").count() == 0


def test_filters_contain_what_was_put_in_and_little_else():
    rng = np.random.default_rng(1)
    typical = {f"l{i:03d}": rng.integers(0, 1 << 62, 500).astype(np.uint64) for i in range(70)}
    filters = LanguageFilters.build(typical)
    for i, language in enumerate(filters.languages):
        inside = filters.containing(typical[language])[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
        assert inside.all()
    other = filters.containing(rng.integers(0, 1 << 62, 20000).astype(np.uint64))[:, 0] & np.uint64(1)
    assert abs(other.mean() - filters.chance[0]) < 0.01


def test_grams_break_at_other_characters_and_texts():
    grams, owner, has = text_grams(["Ab", "", "1 2", "a--b"])
    unpack = lambda g: "".join(chr(int(g) >> s & 0x1FFFFF or 32) for s in (42, 21, 0))
    assert [(unpack(g), int(o)) for g, o in zip(grams, owner)] == [(" ab", 0), ("ab ", 0), (" a ", 3), ("a b", 3), (" b ", 3)]
    assert has.tolist() == [True, False, False, True]


def test_odd_rows_and_clashing_columns(spark):
    grams = text_grams(["the thing"])[0]
    filters = LanguageFilters.build({"en": grams})
    rows = [(1, None, "x"), (1, "", "x"), (None, "12 .", "x"), (2, "the THING", "x"), (3, "你好", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {r.text: (r.lang_pred, round(r.score, 3)) for r in identify_languages(docs, filters).collect()}
    assert found == {None: ("und", 0), "": ("und", 0), "12 .": ("und", 0), "the THING": ("en", 1), "你好": ("en", 0)}
    assert identify_languages(docs.limit(0), LanguageFilters.build({})).count() == 0
    assert identify_languages(docs, LanguageFilters.build({})).filter("lang_pred != 'und'").count() == 0
