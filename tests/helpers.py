"""Small builders for hand-made raw rows used across tests."""

from __future__ import annotations

import datetime as dt

from ratekit.sources.raw import COMPLETION_SCHEMA, ENROLLMENT_SCHEMA

T0 = dt.datetime(2022, 3, 8, 0, 0, 0)


def enrollment_row(
    school_year="2020-21", district="7", school="20", district_name="Alder", school_name="Central High",
    group_by="Race/Ethnicity", label="Hispanic", timing="First Fall", level="Four-Year", count="5",
    file_name="postsecondary_enrollment_current_2020-21.csv", ingested_at=T0,
):
    return (school_year, district, school, district_name, school_name, group_by, label, timing, level, count,
            file_name, ingested_at)


def completion_row(
    school_year="2020-21", district="7", school="20", district_name="Alder", school_name="Central High",
    group_by="Race/Ethnicity", label="Hispanic", cohort="2021", timeframe="4-Year rate",
    status="Completed - Regular High School Diploma", count="10",
    file_name="hs_completion_certified_2020-21.csv", ingested_at=T0,
):
    return (school_year, district, school, district_name, school_name, group_by, label, cohort, timeframe, status,
            count, file_name, ingested_at)


def enrollment_df(spark, rows):
    return spark.createDataFrame(rows, ENROLLMENT_SCHEMA)


def completion_df(spark, rows):
    return spark.createDataFrame(rows, COMPLETION_SCHEMA)


def sorted_rows(df_or_rows):
    """Rows as tuples in a total order that tolerates NULLs, for order-insensitive comparisons."""
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def rounded_rows(df, digits: int = 9):
    """``sorted_rows`` with doubles rounded, for results whose float sums depend on partitioning."""
    return sorted_rows(
        [tuple(round(x, digits) if isinstance(x, float) else x for x in r) for r in df.collect()]
    )
