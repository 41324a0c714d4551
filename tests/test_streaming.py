"""Streams over landed files: micro-batches of any size, resume from checkpoint, late rows."""

from __future__ import annotations

from helpers import sorted_rows

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratekit.plans import ingest
from ratekit.plans.report import rate_report_by_entity
from ratekit.sources.raw import read_completion, read_enrollment
from ratekit.spec import DEFAULT_SPEC, ENROLLMENT_TABLE
from ratekit.streaming import rate_stream
from ratekit.streaming.ingest_stream import read_stream_output, run_stream_ingest
from ratekit.streaming.rate_stream import run_rate_stream
from ratekit.sources.report_io import read_report


def _land_by_file(df, folder, files, prefix="landed"):
    """Land the rows of each delivered file as one Parquet file directly under ``folder``.

    Each file is written to a scratch folder first and then moved in whole,
    as a landing zone receives complete files.
    """
    scratch = tempfile.mkdtemp(prefix="scratch-")
    for i, name in enumerate(files):
        part = f"{scratch}/part{i}"
        df.filter(F.col("file_name") == name).coalesce(1).write.mode("overwrite").parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.rename(f"{part}/{f}", f"{folder}/{prefix}_{i}.parquet")


def test_stream_ingest_resumes_and_matches_batch(spark, sf0001):
    raw = read_enrollment(spark, sf0001)
    files = sorted(r.file_name for r in raw.select("file_name").distinct().collect())
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    _land_by_file(raw, landing, files[:2], "first")
    run_stream_ingest(spark, landing, ENROLLMENT_TABLE, out, max_files_per_trigger=1).awaitTermination()
    first_part = read_stream_output(spark, out, ENROLLMENT_TABLE).count()
    assert first_part == raw.filter(F.col("file_name").isin(files[:2])).count()
    # A rerun with nothing new adds nothing.
    run_stream_ingest(spark, landing, ENROLLMENT_TABLE, out, max_files_per_trigger=1).awaitTermination()
    assert read_stream_output(spark, out, ENROLLMENT_TABLE).count() == first_part
    # More files land; the stream resumes from its checkpoint and takes only those.
    _land_by_file(raw, landing, files[2:], "second")
    run_stream_ingest(spark, landing, ENROLLMENT_TABLE, out, max_files_per_trigger=2).awaitTermination()
    got = read_stream_output(spark, out, ENROLLMENT_TABLE)
    expected, _ = ingest.split_rows(raw, ENROLLMENT_TABLE)
    assert sorted_rows(got) == sorted_rows(expected)


def test_stream_report_takes_in_late_files_and_equals_the_batch_report(spark, sf0001):
    e, c = read_enrollment(spark, sf0001), read_completion(spark, sf0001)
    e_land, c_land = tempfile.mkdtemp(prefix="e-"), tempfile.mkdtemp(prefix="c-")
    out = tempfile.mkdtemp(prefix="rate-stream-")
    e_files = sorted(r.file_name for r in e.select("file_name").distinct().collect())
    c_files = sorted(r.file_name for r in c.select("file_name").distinct().collect())
    on_time_e = [f for f in e_files if "current" in f]
    on_time_c = [f for f in c_files if "certified" in f]
    _land_by_file(e, e_land, on_time_e)
    _land_by_file(c, c_land, on_time_c)
    run_rate_stream(spark, e_land, c_land, out, max_files_per_trigger=1).awaitTermination()
    partial = read_report(spark, f"{out}/report").count()
    # Supplement files land months later in the folders the stream watches.
    _land_by_file(e, e_land, [f for f in e_files if f not in on_time_e], "late")
    _land_by_file(c, c_land, [f for f in c_files if f not in on_time_c], "late")
    run_rate_stream(spark, e_land, c_land, out, max_files_per_trigger=2).awaitTermination()
    got = read_report(spark, f"{out}/report")
    expected = rate_report_by_entity(e, c)
    assert partial > 0
    cols = ["year", "entity_type", "state_id", "breakdown", "value_numerator", "value_denominator", "value"]
    assert sorted_rows(got.select(*cols)) == sorted_rows(expected.select(*cols))


def test_replay_after_a_stop_between_year_folders_gives_the_full_report(spark, sf0001, tmp_path, monkeypatch):
    e, c = read_enrollment(spark, sf0001), read_completion(spark, sf0001)
    out, expected = str(tmp_path), sorted_rows(rate_report_by_entity(e, c).select("year", "state_id", "breakdown", "value"))
    totals = rate_stream.running_totals(e, c)
    rate_stream._merge_batch(out, DEFAULT_SPEC)(totals, 0)
    assert not os.path.exists(f"{out}/_staging/batch_id=0")
    one_key = totals.filter("breakdown = 'Hispanic'")
    write, lost = rate_stream.write_table, tmp_path / "lost"

    def stop_between_years(df, path, partition_by=None):
        if partition_by:
            os.rename(f"{path}/year=2021", lost)
            raise KeyboardInterrupt
        write(df, path)

    monkeypatch.setattr(rate_stream, "write_table", stop_between_years)
    with pytest.raises(KeyboardInterrupt):
        rate_stream._merge_batch(out, DEFAULT_SPEC)(one_key, 1)
    monkeypatch.setattr(rate_stream, "write_table", write)
    rate_stream._merge_batch(out, DEFAULT_SPEC)(one_key, 1)
    found = read_report(spark, f"{out}/report").select("year", "state_id", "breakdown", "value")
    assert sorted_rows(found) == expected
