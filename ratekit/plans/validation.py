"""Row validation of the raw count tables, shared by the batch and streaming ingests.

A row's rejection reason is the first rule it breaks, in a fixed order; a
valid row has no reason.  Rules are plain column expressions, evaluated in
the scan's projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.functions.columns import SCHOOL_YEAR_PATTERN

DIGITS = r"^[0-9]+\z"
CODE = r"^[0-9]{1,4}\z"
COHORT = r"^[0-9]{4}\z"
WHITESPACE_EDGES = r"^\s+|\s+\z"


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (tabs and line breaks included)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, WHITESPACE_EDGES, "")


def _code_ok(c: str) -> Column:
    trimmed = strip_ws(c)
    return F.col(c).isNull() | trimmed.rlike(CODE)


def rejection_reason(with_cohort: bool) -> Column:
    """First failed rule: bad_school_year, bad_cohort (completion), bad_count, bad_district_code,
    bad_school_code; NULL for a valid row."""
    rules: list[tuple[str, Column]] = [
        ("bad_school_year", F.coalesce(F.col("SCHOOL_YEAR").rlike(SCHOOL_YEAR_PATTERN), F.lit(False))),
    ]
    if with_cohort:
        rules.append(("bad_cohort", F.coalesce(F.col("COHORT").rlike(COHORT), F.lit(False))))
    rules += [
        (
            "bad_count",
            F.coalesce(F.col("STUDENT_COUNT").rlike(DIGITS) | (F.col("STUDENT_COUNT") == "*"), F.lit(False)),
        ),
        ("bad_district_code", F.coalesce(_code_ok("DISTRICT_CODE"), F.lit(False))),
        ("bad_school_code", F.coalesce(_code_ok("SCHOOL_CODE"), F.lit(False))),
    ]
    expr = None
    for reason, ok in rules:
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr


def with_reason(df: DataFrame, with_cohort: bool) -> DataFrame:
    return df.withColumn("reason", rejection_reason(with_cohort))


def rejection_reason_sql(with_cohort: bool) -> str:
    """Reference SQL (DuckDB) for ``rejection_reason``."""
    code_ok = (
        "({c} IS NULL OR regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{1,4}}'))"
    )
    parts = ["WHEN NOT coalesce(regexp_full_match(SCHOOL_YEAR, '[0-9]{4}-[0-9]{2}'), false) THEN 'bad_school_year'"]
    if with_cohort:
        parts.append("WHEN NOT coalesce(regexp_full_match(COHORT, '[0-9]{4}'), false) THEN 'bad_cohort'")
    parts += [
        "WHEN NOT coalesce(regexp_full_match(STUDENT_COUNT, '[0-9]+') OR STUDENT_COUNT = '*', false) THEN 'bad_count'",
        f"WHEN NOT coalesce({code_ok.format(c='DISTRICT_CODE')}, false) THEN 'bad_district_code'",
        f"WHEN NOT coalesce({code_ok.format(c='SCHOOL_CODE')}, false) THEN 'bad_school_code'",
    ]
    return "CASE " + " ".join(parts) + " END"
