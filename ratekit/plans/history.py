"""Every version of the published rates, with the days on which it was valid.

Raw counts only ever get added, so one pass is enough: counts are summed per
report key and landing day, running sums over a key's days give its figures at
the end of each day, and a version begins where they change.  A key's window
holds one row per landing day, never raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.columns import percent_rate
from ratekit.plans.prepare import (
    KEPT_COMPLETION_SQL, KEPT_ENROLLMENT_SQL, KEY_COLUMNS, REPORTED_BREAKDOWNS_SQL, kept_completion, kept_enrollment,
)
from ratekit.spec import DEFAULT_SPEC, RateSpec

FIGURES = ("value_numerator", "value_denominator")
UNDATED = dt.date(1970, 1, 1)
_DAY_MICROS = 86_400_000_000


def utc_day(instant: str = "ingested_at") -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_DAY_MICROS)).cast("int"))


def rate_report_versions(enrollment: DataFrame, completion: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per report key and unbroken span of days with the same two counts.

    ``valid_from`` is the first day, ``valid_to`` the day on which the next
    figures took over (NULL for the current ones).  Changes within a day show as
    they stood at its end.  Rows without a landing time count as landed on
    1970-01-01.
    """

    def daily(kept: DataFrame, side: str) -> DataFrame:
        figures = [F.sum("count").alias(f) if f == side else F.lit(None).cast("bigint").alias(f) for f in FIGURES]
        return kept.groupBy(*KEY_COLUMNS, F.coalesce(utc_day(), F.lit(UNDATED)).alias("day")).agg(*figures)

    days = (
        daily(kept_enrollment(enrollment, spec), "value_numerator")
        .unionByName(daily(kept_completion(completion, spec, reported_groups_only=True), "value_denominator"))
        .filter(F.col("year").isNotNull())
        .groupBy(*KEY_COLUMNS, "day")
        .agg(*(F.sum(f).alias(f) for f in FIGURES))
    )
    by_day = Window.partitionBy(*KEY_COLUMNS).orderBy("day")
    running = days.select(*KEY_COLUMNS, "day", *(F.sum(f).over(by_day).alias(f) for f in FIGURES))
    reported = running.filter(F.col("value_numerator").isNotNull() & (F.col("value_denominator") > 0))
    figures = F.struct(*FIGURES)
    changes = reported.withColumn("before", F.lag(figures).over(by_day)).filter(~figures.eqNullSafe(F.col("before")))
    return changes.select(
        *KEY_COLUMNS,
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
        *FIGURES,
        percent_rate(*FIGURES).alias("value"),
    )


def report_on(versions: DataFrame, day: dt.date | str) -> DataFrame:
    """What the report said at the end of ``day``: its keys, counts and rates."""
    on = F.lit(day).cast("date")
    valid = (F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on))
    return versions.filter(valid).drop("valid_from", "valid_to")


# Reference SQL (DuckDB): figures at the end of each landing day, then the days on which they changed.
RATE_REPORT_VERSIONS_SQL = f"""
WITH landed AS (
  SELECT year, etype, sid, GROUP_BY_VALUE AS breakdown, (ingested_at AT TIME ZONE 'UTC')::DATE AS day, cnt AS num, NULL AS den
  FROM ({KEPT_ENROLLMENT_SQL}) e
  UNION ALL
  SELECT year, etype, sid, GROUP_BY_VALUE, (ingested_at AT TIME ZONE 'UTC')::DATE, NULL, cnt
  FROM ({KEPT_COMPLETION_SQL}) c WHERE GROUP_BY_VALUE IN ({REPORTED_BREAKDOWNS_SQL})),
days AS (SELECT DISTINCT year, etype, sid, breakdown, day FROM landed),
reports AS (
  SELECT d.year, d.etype, d.sid, d.breakdown, d.day, sum(num)::BIGINT AS num, sum(den)::BIGINT AS den
  FROM days d JOIN landed l ON d.year = l.year AND d.etype = l.etype AND d.sid = l.sid AND d.breakdown = l.breakdown
   AND l.day <= d.day
  GROUP BY ALL HAVING sum(num) IS NOT NULL AND sum(den) > 0),
changes AS (
  SELECT * FROM reports
  WINDOW k AS (PARTITION BY year, etype, sid, breakdown ORDER BY day)
  QUALIFY lag(num) OVER k IS DISTINCT FROM num OR lag(den) OVER k IS DISTINCT FROM den)
SELECT year::INTEGER AS year, etype AS entity_type, sid AS state_id, breakdown, day AS valid_from,
       lead(day) OVER (PARTITION BY year, etype, sid, breakdown ORDER BY day) AS valid_to,
       num AS value_numerator, den AS value_denominator, num::DOUBLE / den::DOUBLE * 100 AS value
FROM changes
"""
