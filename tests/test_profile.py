"""Profiles and audits on small made-up raw rows with NULLs, repeats and odd labels."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from helpers import T0, enrollment_df, enrollment_row, sorted_rows

from ratekit.operators.profile import null_and_duplicate_counts, repeated_rows, row_copies, without_repeats
from ratekit.plans import profiling


def test_head_and_tail_follow_landing_order_with_nulls_first(spark):
    rows = [enrollment_row(count=str(i), ingested_at=T0 + dt.timedelta(minutes=i)) for i in range(8)]
    rows.append(enrollment_row(count="x", ingested_at=None))
    df = enrollment_df(spark, rows)
    head = profiling.head_rows(df).collect()
    assert [r.row_number for r in head] == [1, 2, 3, 4, 5]
    assert [r.STUDENT_COUNT for r in head] == ["x", "0", "1", "2", "3"]
    tail = profiling.tail_rows(df).collect()
    assert [r.STUDENT_COUNT for r in sorted(tail, key=lambda r: r.row_number)] == ["3", "4", "5", "6", "7"]
    assert profiling.head_rows(df.limit(2), 5).count() == 2


def test_null_and_duplicate_counts(spark):
    rows = [enrollment_row(district=None)] * 3 + [enrollment_row(count="*"), enrollment_row(count="0")]
    report = {r.column_name: r for r in null_and_duplicate_counts(enrollment_df(spark, rows), "t").collect()}
    assert report["DISTRICT_CODE"].null_count == 3
    assert report["STUDENT_COUNT"].null_count == 0
    assert report["ingested_at"].data_type == "timestamp"
    assert {r.duplicate_rows for r in report.values()} == {2}
    copies = profiling.duplicate_rows(enrollment_df(spark, rows)).collect()
    assert [r.copies for r in copies] == [3]


@pytest.mark.parametrize("most_shared", [0, 1000])
def test_repeats_are_told_from_rows_with_equal_digests(spark, most_shared):
    # NULLs don't count in a digest, so the first three rows share theirs.
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("b", "a", 1), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, `y z` string, copies_of int")
    assert sorted_rows(repeated_rows(df, most_shared)) == sorted_rows([("a", None, 1, 2), (None, None, None, 2)])
    assert sorted_rows(without_repeats(df, most_shared)) == sorted_rows(set(rows))


def test_whole_rows_are_not_shuffled_to_find_repeats(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/hs_completion.parquet")
    found = without_repeats(df)
    assert found.count() == df.distinct().count()
    plan = repeated_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted_rows(repeated_rows(df)) == sorted_rows(row_copies(df).filter("copies > 1"))


def test_dedup_counts_per_file(spark):
    rows = [enrollment_row()] * 3 + [enrollment_row(file_name="other.csv")]
    raw = enrollment_df(spark, rows)
    stats = {r.file_name: r for r in profiling.dedup_stats("t", raw, raw.distinct()).collect()}
    assert (stats["postsecondary_enrollment_current_2020-21.csv"].repeats_removed, stats["other.csv"].rows_out) == (2, 1)


def test_missing_tokens_count_as_missing_only_when_asked(spark):
    rows = [enrollment_row(count="NA"), enrollment_row(count="5")]
    df = enrollment_df(spark, rows)
    plain = {r.column_name: r.null_count for r in null_and_duplicate_counts(df, "t").collect()}
    tokens = {r.column_name: r.null_count for r in null_and_duplicate_counts(df, "t", ("NA",)).collect()}
    assert (plain["STUDENT_COUNT"], tokens["STUDENT_COUNT"]) == (0, 1)


def _no_completion(spark):
    from helpers import completion_df

    return completion_df(spark, [])


def test_rows_that_differ_only_in_where_null_stands_are_no_repeats(spark):
    from ratekit.operators.profile import repeated_rows

    df = spark.createDataFrame([(None, "a"), ("a", None), ("b", "b"), ("b", "b")], "x string, y string")
    assert {r.duplicate_rows for r in null_and_duplicate_counts(df, "t").collect()} == {1}
    assert [(r.x, r.y, r.copies) for r in repeated_rows(df).collect()] == [("b", "b", 2)]


def test_empty_text_is_a_distinct_value(spark):
    from ratekit.operators.profile import approx_distinct_columns

    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    assert [r.distinct_estimate for r in approx_distinct_columns(df, "t").collect()] == [3]


def test_removing_repeats_equals_distinct(spark, odd_dir):
    from helpers import sorted_rows

    from ratekit.operators.profile import without_repeats
    from ratekit.sources.raw import read_completion

    raw = read_completion(spark, odd_dir)
    assert sorted_rows(without_repeats(raw)) == sorted_rows(raw.distinct())
