"""Validated ingest: typing, quarantine reasons, header trimming and rerun safety.

Every raw row below is made up for the test; several are deliberately malformed.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import completion_df, completion_row, enrollment_df, enrollment_row, sorted_rows
from ratekit.plans import ingest
from ratekit.sources.report_io import write_table
from ratekit.spec import COMPLETION_TABLE, ENROLLMENT_TABLE


def _odd_enrollment(spark):
    return enrollment_df(
        spark,
        [
            enrollment_row(count="*"),
            enrollment_row(district=" 42 ", school="0007", count="0"),
            enrollment_row(district=None, school=None, school_name="[Statewide]", count="12"),
            enrollment_row(school_year="2020-2021", count="3"),
            enrollment_row(count="12a"),
            enrollment_row(count=None),
            enrollment_row(district="12345"),
            enrollment_row(district="A1"),
            enrollment_row(school="99999", file_name="postsecondary_enrollment_supplement_2020-21.csv"),
            enrollment_row(count="5"),
            enrollment_row(count="5"),
        ],
    )


def test_rows_split_into_typed_and_quarantine_with_first_failed_rule(spark):
    raw = _odd_enrollment(spark)
    valid, quarantined = ingest.split_rows(raw, ENROLLMENT_TABLE)
    assert valid.count() + quarantined.count() == raw.count()
    reasons = sorted(r.reason for r in quarantined.select("reason").collect())
    assert reasons == sorted(
        ["bad_school_year", "bad_count", "bad_count", "bad_district_code", "bad_district_code", "bad_school_code"]
    )
    rows = {(r.district_code, r.school_code, r.student_count, r.suppressed) for r in valid.collect()}
    assert ("7", "20", None, True) in rows
    assert ("42", "0007", 0, False) in rows
    assert (None, None, 12, False) in rows
    assert valid.filter(F.col("student_count") == 5).count() == 2
    assert valid.columns == list(ingest.ENROLLMENT_TYPED_COLUMNS)


def test_completion_checks_the_cohort(spark):
    raw = completion_df(spark, [completion_row(cohort="20x1"), completion_row(cohort="2021", count="7")])
    valid, quarantined = ingest.split_rows(raw, COMPLETION_TABLE)
    assert [r.reason for r in quarantined.collect()] == ["bad_cohort"]
    assert [(r.cohort, r.student_count) for r in valid.collect()] == [(2021, 7)]


def test_rerun_and_resume_give_the_same_table(spark):
    raw = _odd_enrollment(spark)
    out = tempfile.mkdtemp(prefix="ingest-")
    first = sorted_rows(ingest.ingest(spark, raw, ENROLLMENT_TABLE, out))
    again = sorted_rows(ingest.ingest(spark, raw, ENROLLMENT_TABLE, out))
    assert first == again
    resumed_dir = tempfile.mkdtemp(prefix="ingest-")
    one_file = raw.filter(F.col("file_name").endswith("current_2020-21.csv"))
    ingest.ingest(spark, one_file, ENROLLMENT_TABLE, resumed_dir)
    resumed = sorted_rows(ingest.ingest(spark, raw, ENROLLMENT_TABLE, resumed_dir))
    assert resumed == first
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() + len(first) == raw.count()


def test_a_stop_between_data_and_ledger_does_not_duplicate_a_file(spark):
    raw = _odd_enrollment(spark)
    out = tempfile.mkdtemp(prefix="ingest-")
    valid, _ = ingest.split_rows(raw, ENROLLMENT_TABLE)
    # Simulate a run that wrote its rows but stopped before recording the file.
    write_table(valid, f"{out}/typed", partition_by=["file_name"])
    result = ingest.ingest(spark, raw, ENROLLMENT_TABLE, out)
    assert result.count() == valid.count()
