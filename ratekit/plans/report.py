"""The college-going-rate reports.

``rate_report_by_entity`` is the per-entity report: for each report year,
entity and student group, first-fall enrollees over four-year completers.
Each side is summed on the report key with a partial (map-side) aggregate,
so a hot key never reaches one task as raw rows, and the two summed sides
join on that same key, reusing the aggregate's hash partitioning.

``rate_report`` keeps the semantics of the original one-year load: totals
are pooled by school *name* and student group, every enrollment row pairs
with every completion row of its codes, and rows with equal figures collapse
to one.  Instead of pairing raw rows (m x n) and collapsing afterwards, each
side is first reduced to its distinct keys with totals, which gives the same
collapsed result from a much smaller join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.columns import percent_rate
from ratekit.plans.prepare import (
    KEPT_COMPLETION_SQL,
    KEPT_ENROLLMENT_SQL,
    kept_completion_sql,
    kept_enrollment_sql,
    KEY_COLUMNS,
    kept_completion,
    kept_enrollment,
    school_year_text,
)
from ratekit.spec import DEFAULT_SPEC, REPORT_COLUMNS, RateSpec


def _report_columns(df: DataFrame, spec: RateSpec, file_name=None) -> DataFrame:
    if file_name is None:
        file_name = F.format_string(
            spec.enrollment_file_template.replace("{school_year}", "%s"), school_year_text("year")
        )
    return df.select(
        F.col("year").cast("int").alias("year"),
        F.lit(spec.state).alias("state"),
        "entity_type",
        "state_id",
        "district_name",
        "school_name",
        F.lit(spec.data_type).alias("data_type"),
        "breakdown",
        F.col("value_numerator").cast("bigint").alias("value_numerator"),
        F.col("value_denominator").cast("bigint").alias("value_denominator"),
        F.col("value").cast("double").alias("value"),
        (file_name if not isinstance(file_name, str) else F.lit(file_name)).alias("file_name"),
    )


def enrollment_sums(enrollment: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Numerator per report key: summed first-fall counts (NULL when all suppressed) and names.

    Rows are first summed per key and name spelling with a hash aggregate,
    which collapses them map-side; only that small result is then reduced to
    one row per key with the smallest names (text minimums aggregate by
    sorting, so they never see the raw rows).
    """
    per_spelling = (
        kept_enrollment(enrollment, spec)
        .groupBy(*KEY_COLUMNS, "DISTRICT_NAME", "SCHOOL_NAME")
        .agg(F.sum("count").alias("partial"))
    )
    return per_spelling.groupBy(*KEY_COLUMNS).agg(
        F.sum("partial").alias("value_numerator"),
        F.min("DISTRICT_NAME").alias("district_name"),
        F.min("SCHOOL_NAME").alias("school_name"),
    )


def completion_sums(completion: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Denominator per report key: summed four-year completer counts (NULL when all suppressed)."""
    return (
        kept_completion(completion, spec, reported_groups_only=True)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("count").alias("value_denominator"))
    )


def rate_report_by_entity(
    enrollment: DataFrame, completion: DataFrame, spec: RateSpec = DEFAULT_SPEC
) -> DataFrame:
    """One rate per report year, entity and student group, in the twelve report columns."""
    joined = (
        enrollment_sums(enrollment, spec)
        .join(completion_sums(completion, spec), list(KEY_COLUMNS), "inner")
        .filter(F.col("value_numerator").isNotNull() & (F.col("value_denominator") > 0))
        .withColumn("value", percent_rate("value_numerator", "value_denominator"))
    )
    return _report_columns(joined, spec)


def _pooled_side(kept: DataFrame, count_alias: str, keep_entity: bool) -> DataFrame:
    """Distinct join keys of one side, each with the total of its (SCHOOL_NAME, group).

    Raw rows are first reduced by a hash aggregate to one row per join key,
    name and entity (map-side, so a hot name never reaches one task as raw
    rows); the name totals are then a window sum over that reduced set, where
    a partition holds one name's entities, not its rows.  NULL names form one
    partition, as they form one group.
    """
    detail_cols = ["SCHOOL_YEAR", "dist_code", "sch_code", "breakdown", "SCHOOL_NAME"]
    if keep_entity:
        detail_cols += ["entity_type", "state_id", "DISTRICT_NAME"]
    detail = kept.groupBy(*detail_cols).agg(F.sum("count").alias("partial"))
    by_name = Window.partitionBy("SCHOOL_NAME", "breakdown")
    totals = detail.withColumn(count_alias, F.sum("partial").over(by_name))
    out = ["SCHOOL_YEAR", "dist_code", "sch_code", "breakdown", count_alias]
    if keep_entity:
        out += ["entity_type", "state_id", "DISTRICT_NAME", "SCHOOL_NAME"]
    return totals.select(*out).distinct()


def rate_report(
    enrollment: DataFrame,
    completion: DataFrame,
    school_year: str = "2020-21",
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The original one-year report: name-pooled totals, collapsed on equal figures.

    Totals are keyed on school name and student group regardless of codes, so
    same-named schools pool and every district roll-up row carries the total of
    all districts.  Rows equal in breakdown, numerator, denominator and value
    collapse into the one with the lowest state_id.
    """
    enr = _pooled_side(kept_enrollment(enrollment, spec, school_year), "value_numerator", True)
    com = _pooled_side(
        kept_completion(completion, spec, school_year, reported_groups_only=True),
        "value_denominator",
        False,
    )
    pairs = (
        enr.join(com, ["SCHOOL_YEAR", "dist_code", "sch_code", "breakdown"], "inner")
        .filter(
            F.col("value_numerator").isNotNull()
            & F.col("value_denominator").isNotNull()
            & (F.col("value_denominator") != 0)
        )
        .withColumn("value", percent_rate("value_numerator", "value_denominator"))
    )
    collapsed = pairs.groupBy("breakdown", "value_numerator", "value_denominator", "value").agg(
        F.min(
            F.struct(
                "state_id",
                F.col("DISTRICT_NAME").alias("district_name"),
                F.col("SCHOOL_NAME").alias("school_name"),
                "entity_type",
            )
        ).alias("pick")
    )
    year = int(school_year[:4]) + 1
    return _report_columns(
        collapsed.select(
            F.lit(year).alias("year"),
            "pick.entity_type",
            "pick.state_id",
            "pick.district_name",
            "pick.school_name",
            "breakdown",
            "value_numerator",
            "value_denominator",
            "value",
        ),
        spec,
        file_name=spec.enrollment_file_template.format(school_year=school_year),
    )


def joined_counts(
    enrollment: DataFrame, completion: DataFrame, spec: RateSpec = DEFAULT_SPEC
) -> DataFrame:
    """Every pairing of a kept enrollment row with a kept completion row on the report's join keys.

    Nothing is summed: m and n rows of a key give m x n output rows.  The
    result is delivered sorted by student group; rows of one group are
    further ordered by year and codes, which lets the range partitioner of
    the sort split a large group (All Students) across tasks.
    """
    e = kept_enrollment(enrollment, spec).select(
        "SCHOOL_YEAR",
        "dist_code",
        "sch_code",
        "breakdown",
        F.col("SCHOOL_NAME").alias("enrollment_school_name"),
        F.col("INSTITUTION_LEVEL").alias("institution_level"),
        F.col("count").alias("enrolled"),
    )
    c = kept_completion(completion, spec, reported_groups_only=True).select(
        "SCHOOL_YEAR",
        "dist_code",
        "sch_code",
        "breakdown",
        F.col("SCHOOL_NAME").alias("completion_school_name"),
        F.col("COMPLETION_STATUS").alias("completion_status"),
        F.col("count").alias("completed"),
    )
    return (
        e.join(c, ["SCHOOL_YEAR", "dist_code", "sch_code", "breakdown"], "inner")
        .select(
            F.col("SCHOOL_YEAR").alias("school_year"),
            F.col("dist_code").alias("district_code"),
            F.col("sch_code").alias("school_code"),
            "breakdown",
            "enrollment_school_name",
            "completion_school_name",
            "institution_level",
            "completion_status",
            "enrolled",
            "completed",
        )
        .orderBy("breakdown", "school_year", "district_code", "school_code")
    )


__all__ = [
    "REPORT_COLUMNS",
    "completion_sums",
    "enrollment_sums",
    "joined_counts",
    "rate_report",
    "rate_report_by_entity",
]


def rate_report_by_entity_sql(
    enrollment_source: str = "postsecondary_enrollment", completion_source: str = "hs_completion"
) -> str:
    """Reference SQL (DuckDB) for the per-entity report over two raw relations."""
    return f"""
WITH e AS (
  SELECT year, etype, sid, GROUP_BY_VALUE AS breakdown, sum(cnt) AS num,
         min(DISTRICT_NAME) AS district_name, min(SCHOOL_NAME) AS school_name
  FROM ({kept_enrollment_sql(enrollment_source)}) GROUP BY ALL),
c AS (
  SELECT year, etype, sid, GROUP_BY_VALUE AS breakdown, sum(cnt) AS den
  FROM ({kept_completion_sql(completion_source)}) GROUP BY ALL)
SELECT e.year::INTEGER AS year, 'WI' AS state, e.etype AS entity_type, e.sid AS state_id,
       e.district_name, e.school_name,
       'Percent Enrolled in College Immediately Following High School' AS data_type,
       e.breakdown, e.num::BIGINT AS value_numerator, c.den::BIGINT AS value_denominator,
       e.num::DOUBLE / c.den::DOUBLE * 100 AS value,
       'postsecondary_enrollment_current_' || (e.year - 1)::VARCHAR || '-'
         || lpad(((e.year) % 100)::VARCHAR, 2, '0') || '.csv' AS file_name
FROM e JOIN c ON e.year = c.year AND e.etype = c.etype AND e.sid = c.sid AND e.breakdown = c.breakdown
WHERE e.num IS NOT NULL AND c.den > 0
"""


RATE_REPORT_BY_ENTITY_SQL = rate_report_by_entity_sql()


def rate_report_sql(school_year: str = "2020-21") -> str:
    """Reference SQL (DuckDB) for the original one-year report."""
    year = int(school_year[:4]) + 1
    return f"""
WITH e AS (
  SELECT *, sum(cnt) OVER (PARTITION BY SCHOOL_NAME, GROUP_BY_VALUE) AS num
  FROM ({KEPT_ENROLLMENT_SQL}) WHERE SCHOOL_YEAR = '{school_year}'),
c AS (
  SELECT *, sum(cnt) OVER (PARTITION BY SCHOOL_NAME, GROUP_BY_VALUE) AS den
  FROM ({KEPT_COMPLETION_SQL}) WHERE SCHOOL_YEAR = '{school_year}'),
p AS (
  SELECT e.GROUP_BY_VALUE AS breakdown, e.num, c.den, e.num::DOUBLE / c.den::DOUBLE * 100 AS value,
         e.sid, e.etype, e.DISTRICT_NAME AS dn, e.SCHOOL_NAME AS sn
  FROM e JOIN c ON e.SCHOOL_YEAR = c.SCHOOL_YEAR AND e.dcode = c.dcode AND e.scode = c.scode
   AND e.GROUP_BY_VALUE = c.GROUP_BY_VALUE
  WHERE e.num IS NOT NULL AND c.den IS NOT NULL AND c.den <> 0),
r AS (
  SELECT *, row_number() OVER (PARTITION BY breakdown, num, den, value
                               ORDER BY sid, dn NULLS FIRST, sn NULLS FIRST) AS rn FROM p)
SELECT {year} AS year, 'WI' AS state, etype AS entity_type, sid AS state_id, dn AS district_name,
       sn AS school_name, 'Percent Enrolled in College Immediately Following High School' AS data_type,
       breakdown, num::BIGINT AS value_numerator, den::BIGINT AS value_denominator, value,
       'postsecondary_enrollment_current_{school_year}.csv' AS file_name
FROM r WHERE rn = 1
"""


RATE_REPORT_SQL = rate_report_sql()

JOINED_COUNTS_SQL = f"""
SELECT e.SCHOOL_YEAR AS school_year, e.dcode AS district_code, e.scode AS school_code,
       e.GROUP_BY_VALUE AS breakdown, e.SCHOOL_NAME AS enrollment_school_name,
       c.SCHOOL_NAME AS completion_school_name, e.INSTITUTION_LEVEL AS institution_level,
       c.COMPLETION_STATUS AS completion_status, e.cnt AS enrolled, c.cnt AS completed
FROM ({KEPT_ENROLLMENT_SQL}) e JOIN ({KEPT_COMPLETION_SQL}) c
  ON e.SCHOOL_YEAR = c.SCHOOL_YEAR AND e.dcode = c.dcode AND e.scode = c.scode
 AND e.GROUP_BY_VALUE = c.GROUP_BY_VALUE
ORDER BY breakdown
"""

# Reference SQL (DuckDB) for the text export: every report column as text, NULL kept.
REPORT_EXPORT_SQL = f"""
SELECT year::VARCHAR AS year, state, entity_type, state_id, district_name, school_name, data_type, breakdown,
       value_numerator::VARCHAR AS value_numerator, value_denominator::VARCHAR AS value_denominator,
       value::VARCHAR AS value, file_name
FROM ({RATE_REPORT_BY_ENTITY_SQL}) r"""
