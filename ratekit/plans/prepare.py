"""Row preparation shared by the rate jobs: keys, entity tags, counts and filters.

``tag_rows`` derives the report keys from a raw count row; ``kept_enrollment``
and ``kept_completion`` apply each side's filters.  All filters compare the
raw text columns, so they are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.columns import (
    cohort_text,
    digit_count,
    entity_type,
    report_year,
    standard_code,
    state_id,
)
from ratekit.spec import DEFAULT_SPEC, RateSpec

KEY_COLUMNS = ("year", "entity_type", "state_id", "breakdown")
JOIN_COLUMNS = ("SCHOOL_YEAR", "dist_code", "sch_code", "breakdown")


def tag_rows(df: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Add year, padded codes, entity_type, state_id, breakdown and the numeric count."""
    return (
        df.withColumns(
            {
                "year": report_year("SCHOOL_YEAR"),
                "dist_code": standard_code("DISTRICT_CODE", spec),
                "sch_code": standard_code("SCHOOL_CODE", spec),
                "entity_type": entity_type("SCHOOL_NAME", spec),
                "breakdown": F.col("GROUP_BY_VALUE"),
                "count": digit_count("STUDENT_COUNT"),
            }
        )
        .withColumn("state_id", state_id("entity_type", "dist_code", "sch_code", spec))
    )


def enrollment_filter(spec: RateSpec = DEFAULT_SPEC):
    return (F.col("INITIAL_ENROLLMENT") == spec.numerator_timing) & F.col("GROUP_BY_VALUE").isin(
        *spec.breakdowns
    )


def completion_filter(spec: RateSpec = DEFAULT_SPEC):
    return (
        (F.col("TIMEFRAME") == spec.denominator_timeframe)
        & F.col("COMPLETION_STATUS").isin(*spec.completed_statuses)
        & (F.col("COHORT") == cohort_text("SCHOOL_YEAR"))
    )


def kept_enrollment(
    raw: DataFrame, spec: RateSpec = DEFAULT_SPEC, school_year: str | None = None
) -> DataFrame:
    """Enrollment rows that count toward the numerator: first-fall enrollees of a reported group."""
    df = raw if school_year is None else raw.filter(F.col("SCHOOL_YEAR") == school_year)
    return tag_rows(df.filter(enrollment_filter(spec)), spec)


def kept_completion(
    raw: DataFrame,
    spec: RateSpec = DEFAULT_SPEC,
    school_year: str | None = None,
    reported_groups_only: bool = False,
) -> DataFrame:
    """Completion rows that count toward the denominator: four-year completers of the year's cohort.

    ``reported_groups_only`` also drops labels outside the reported list; the
    rate join would drop them anyway, so the rate jobs filter them at the scan.
    """
    df = raw if school_year is None else raw.filter(F.col("SCHOOL_YEAR") == school_year)
    cond = completion_filter(spec)
    if reported_groups_only:
        cond = cond & F.col("GROUP_BY_VALUE").isin(*spec.breakdowns)
    return tag_rows(df.filter(cond), spec)


def school_year_text(year_col: str = "year"):
    """Report year back to its school year text: 2021 -> '2020-21'."""
    y = F.col(year_col)
    return F.format_string("%d-%02d", y - 1, F.pmod(y, F.lit(100)))


# Reference SQL (DuckDB) for the row preparation above, used to test the jobs.
# tagged_sql(table) returns the raw rows of ``table`` with the derived report
# columns year, dcode, scode, etype, sid and cnt.
def tagged_sql(table: str, spec: RateSpec = DEFAULT_SPEC) -> str:
    return f"""SELECT t.*,
  CASE WHEN regexp_full_match(SCHOOL_YEAR, '[0-9]{{4}}-[0-9]{{2}}')
       THEN CAST(substr(SCHOOL_YEAR, 1, 4) AS INTEGER) + 1 END AS year,
  CASE WHEN DISTRICT_CODE IS NULL THEN '{spec.missing_code}'
       ELSE lpad(DISTRICT_CODE, {spec.code_width}, '{spec.code_pad}') END AS dcode,
  CASE WHEN SCHOOL_CODE IS NULL THEN '{spec.missing_code}'
       ELSE lpad(SCHOOL_CODE, {spec.code_width}, '{spec.code_pad}') END AS scode,
  CASE WHEN SCHOOL_NAME = '{spec.statewide_marker}' THEN 'state'
       WHEN SCHOOL_NAME = '{spec.districtwide_marker}' THEN 'district' ELSE 'school' END AS etype,
  CASE WHEN SCHOOL_NAME = '{spec.statewide_marker}' THEN '{spec.state_entity_id}'
       WHEN SCHOOL_NAME = '{spec.districtwide_marker}'
         THEN (CASE WHEN DISTRICT_CODE IS NULL THEN '{spec.missing_code}'
                    ELSE lpad(DISTRICT_CODE, {spec.code_width}, '{spec.code_pad}') END)
       ELSE (CASE WHEN DISTRICT_CODE IS NULL THEN '{spec.missing_code}'
                  ELSE lpad(DISTRICT_CODE, {spec.code_width}, '{spec.code_pad}') END)
         || (CASE WHEN SCHOOL_CODE IS NULL THEN '{spec.missing_code}'
                  ELSE lpad(SCHOOL_CODE, {spec.code_width}, '{spec.code_pad}') END) END AS sid,
  CASE WHEN regexp_full_match(STUDENT_COUNT, '[0-9]+') THEN TRY_CAST(STUDENT_COUNT AS BIGINT) END AS cnt
FROM {table} t"""


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


REPORTED_BREAKDOWNS_SQL = _sql_list(DEFAULT_SPEC.breakdowns)
COMPLETED_STATUSES_SQL = _sql_list(DEFAULT_SPEC.completed_statuses)

def kept_enrollment_sql(source: str = "postsecondary_enrollment") -> str:
    return f"""SELECT * FROM ({tagged_sql(source)}) k
WHERE INITIAL_ENROLLMENT = 'First Fall' AND GROUP_BY_VALUE IN ({REPORTED_BREAKDOWNS_SQL})"""


def kept_completion_sql(source: str = "hs_completion") -> str:
    return f"""SELECT * FROM ({tagged_sql(source)}) k
WHERE TIMEFRAME = '4-Year rate' AND COMPLETION_STATUS IN ({COMPLETED_STATUSES_SQL})
  AND COHORT = CAST(year AS VARCHAR)"""


KEPT_ENROLLMENT_SQL = kept_enrollment_sql()
KEPT_COMPLETION_SQL = kept_completion_sql()
