"""The corpus pipeline on documents with planted cases, and its restart after a failure."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder):
    """Made-up documents: usual texts in two languages, copies, a benchmark passage, a false credential, odd rows."""
    rng = random.Random(12)
    letters = {"aa": "abcdefgh", "bb": "mnopqrst"}
    words = {k: ["".join(rng.choice(v) for _ in range(rng.randint(3, 7))) for _ in range(300)] for k, v in letters.items()}
    text = lambda lang, n=80: " ".join(rng.choice(words[lang]) for _ in range(n))
    docs = [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(200)]
    item = text("aa", 30)
    docs += [(200, docs[0][1], "bb"), (201, f"{text('aa')} {item} {text('aa')}", "aa")]
    docs += [(202, f"{text('bb')} password = Zq81xkPw02Lmv {text('bb')}", "bb")]
    docs += [(203, None, "aa"), (204, "", None), (205, " 12 - 34 ", "bb"), (206, text("aa", 60_000), "aa")]
    rows = [(i, t, lang, "web", len(t or "")) for i, t, lang in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect_and_a_failed_run_goes_on(spark, tmp_path, monkeypatch):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    _write(spark, data)
    ran, stages = [], corpus_pipeline.STAGES

    def noted(name, stage, fails=False):
        def run(*arguments):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped by the test")
            return stage(*arguments)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(n, s, fails=i == 3) for i, (n, s) in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped by the test"):
        corpus_pipeline.run(spark, data, work)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(n, s) for n, s in stages])
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, data, work).collect()}
    names = [n for n, _ in stages]
    assert ran == names[:4] + names[3:]
    # One of the two copies, the benchmark passage and the texts without a language go.
    assert len(kept.keys() & {0, 200}) == 1
    assert kept.keys() - {0, 200} == set(range(1, 200)) | {202, 206}
    redacted = spark.read.parquet(f"{work}/4_secrets").filter("doc_id = 202").first()
    assert "Zq81xkPw02Lmv" not in redacted.text and redacted.n_chars == len(redacted.text)
