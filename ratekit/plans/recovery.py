"""Recovery of missing school codes from other rows of the same school, and the rate report over the mended rows.

A school row without its district or school code would pool under the
missing-code slot with every other such school.  The same school's complete
rows, of either table and any year, tell which code belongs there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.functions.columns import percent_rate
from ratekit.functions.text import normalized_name
from ratekit.plans.prepare import KEY_COLUMNS, kept_completion, kept_enrollment, tag_rows
from ratekit.plans.prepare import KEPT_COMPLETION_SQL, KEPT_ENROLLMENT_SQL, tagged_sql
from ratekit.plans.warehouse import NORMALIZED_NAME_SQL
from ratekit.spec import COMPLETION_TABLE, DEFAULT_SPEC, ENROLLMENT_TABLE, RateSpec

#: What tells the rows of one school apart in a raw table.
LABELS = ("SCHOOL_YEAR", "DISTRICT_CODE", "SCHOOL_CODE", "DISTRICT_NAME", "SCHOOL_NAME")


def school_labels(enrollment: DataFrame, completion: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct ``LABELS`` of the school rows of each ``raw_table``, with padded codes and comparable names."""
    sides = [
        df.select(*LABELS).distinct().withColumn("raw_table", F.lit(name))
        for name, df in ((ENROLLMENT_TABLE, enrollment), (COMPLETION_TABLE, completion))
    ]
    # Only codes and names matter here; the columns that tagging also reads are not part of a label.
    both = sides[0].unionByName(sides[1]).withColumns({"GROUP_BY_VALUE": F.lit(None), "STUDENT_COUNT": F.lit("")})
    return (
        tag_rows(both, spec)
        .filter("entity_type = 'school'")
        .select(
            "raw_table", *LABELS, "dist_code", "sch_code", "state_id",
            normalized_name("DISTRICT_NAME").alias("district_key"), normalized_name("SCHOOL_NAME").alias("school_key"),
        )
    )


def recovered_codes(labels: DataFrame) -> DataFrame:
    """Labels without a code: how many codes fit (``n_fits``), and the one that does (``recovered_id``).

    A code fits when a complete label has it with the same school name, the
    same district (by code, or by name where that code is missing) and the
    same school code where there is one.  A school with complete rows in the
    label's own table and year isn't missing there, so its code doesn't fit.
    """
    complete = F.col("DISTRICT_CODE").isNotNull() & F.col("SCHOOL_CODE").isNotNull()
    known = labels.filter(complete)

    def district(by_code: bool) -> Column:
        return F.struct(F.lit(by_code).alias("by_code"), F.col("dist_code" if by_code else "district_key").alias("of"))

    candidates = (
        known.withColumn("district", F.explode(F.array(district(True), district(False))))
        .filter("school_key IS NOT NULL AND district.of IS NOT NULL")
        .select("school_key", "district", F.col("sch_code").alias("known_code"), F.col("state_id").alias("fit"))
        .distinct()
    )
    lost = labels.filter(~complete).withColumn(
        "district", F.when(F.col("DISTRICT_CODE").isNotNull(), district(True)).otherwise(district(False))
    )
    present = known.select("raw_table", "SCHOOL_YEAR", F.col("state_id").alias("fit")).distinct()
    fits = (
        lost.join(candidates, ["school_key", "district"])
        .filter(F.col("SCHOOL_CODE").isNull() | (F.col("sch_code") == F.col("known_code")))
        .join(present, ["raw_table", "SCHOOL_YEAR", "fit"], "left_anti")
        .select("raw_table", *LABELS, "fit")
    )
    # Labels without any fit take part with a NULL, which neither count nor minimum sees.
    every = fits.unionByName(lost.select("raw_table", *LABELS, F.lit(None).cast("string").alias("fit")))
    found = every.groupBy("raw_table", *LABELS).agg(F.count_distinct("fit").alias("n_fits"), F.min("fit").alias("first"))
    return found.select("raw_table", *LABELS, "n_fits", F.when(F.col("n_fits") == 1, F.col("first")).alias("recovered_id"))


def unrecovered_schools(codes: DataFrame) -> DataFrame:
    """The labels whose code stays missing, and whether none or several codes fit."""
    reason = F.when(F.col("n_fits") == 0, F.lit("no_fit")).otherwise(F.lit("several_fit"))
    return codes.filter("recovered_id IS NULL").select("raw_table", *LABELS, reason.alias("reason"), "n_fits")


def _mended_sums(kept: DataFrame, codes: DataFrame, table: str, total: str) -> DataFrame:
    """Counts of one side per report key after recovery, and the rows that took a code.

    Rows are summed per label before the join, so it never sees raw rows.
    """
    parts = kept.groupBy(*KEY_COLUMNS, *LABELS).agg(F.sum("count").alias("part"), F.count("*").alias("n_rows"))
    lost = F.col("DISTRICT_CODE").isNull() | F.col("SCHOOL_CODE").isNull()
    found = codes.filter((F.col("raw_table") == table) & F.col("recovered_id").isNotNull())
    found = found.select(*(F.col(c).alias(f"of_{c}") for c in LABELS), "recovered_id")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in LABELS]
    mended = parts.filter(lost & (F.col("entity_type") == "school")).join(found, same, "left")
    mended = mended.withColumns(
        {
            "state_id": F.coalesce("recovered_id", "state_id"),
            "n_rows": F.when(F.col("recovered_id").isNotNull(), F.col("n_rows")).otherwise(0),
        }
    )
    whole = parts.filter(~lost | (F.col("entity_type") != "school")).withColumn("n_rows", F.lit(0))
    columns = [*KEY_COLUMNS, "part", "n_rows"]
    both = whole.select(*columns).unionByName(mended.select(*columns))
    return both.groupBy(*KEY_COLUMNS).agg(F.sum("part").alias(total), F.sum("n_rows").alias(f"{total}_rows"))


def recovered_rate_report(
    enrollment: DataFrame, completion: DataFrame, codes: DataFrame, spec: RateSpec = DEFAULT_SPEC
) -> DataFrame:
    """The per-entity rates over rows whose missing codes are filled in from ``codes`` (``recovered_codes``)."""
    e = _mended_sums(kept_enrollment(enrollment, spec), codes, ENROLLMENT_TABLE, "value_numerator")
    kept = kept_completion(completion, spec, reported_groups_only=True)
    c = _mended_sums(kept, codes, COMPLETION_TABLE, "value_denominator")
    return (
        e.join(c, list(KEY_COLUMNS))
        .filter("value_numerator IS NOT NULL AND value_denominator > 0")
        .select(
            *KEY_COLUMNS, "value_numerator", "value_denominator",
            percent_rate("value_numerator", "value_denominator").alias("value"),
            (F.col("value_numerator_rows") + F.col("value_denominator_rows")).alias("recovered_rows"),
        )
    )


# Reference SQL (DuckDB).
def _mended_sql(kept: str, table: str) -> str:
    """Kept rows with the code that fits: looked up row by row among all complete school rows."""
    return f"""
SELECT k.year, etype, GROUP_BY_VALUE AS breakdown, cnt, coalesce(f.fit, sid) AS sid, f.fit IS NOT NULL AS took
FROM (SELECT *, {NORMALIZED_NAME_SQL.format(c="SCHOOL_NAME")} AS sk, {NORMALIZED_NAME_SQL.format(c="DISTRICT_NAME")} AS dk FROM ({kept}) r) k
LEFT JOIN (
  SELECT l.SCHOOL_YEAR, l.DISTRICT_CODE, l.SCHOOL_CODE, l.dk, l.sk, min(a.sid) AS fit
  FROM labels l JOIN labels a ON a.DISTRICT_CODE IS NOT NULL AND a.SCHOOL_CODE IS NOT NULL AND a.sk = l.sk
   AND CASE WHEN l.DISTRICT_CODE IS NULL THEN a.dk = l.dk ELSE a.dcode = l.dcode END
   AND (l.SCHOOL_CODE IS NULL OR a.scode = l.scode)
  WHERE l.t = '{table}' AND (l.DISTRICT_CODE IS NULL OR l.SCHOOL_CODE IS NULL)
    AND NOT EXISTS (SELECT 1 FROM labels o WHERE o.t = l.t AND o.SCHOOL_YEAR = l.SCHOOL_YEAR AND o.sid = a.sid
                    AND o.DISTRICT_CODE IS NOT NULL AND o.SCHOOL_CODE IS NOT NULL)
  GROUP BY ALL HAVING count(DISTINCT a.sid) = 1) f
  ON k.etype = 'school' AND k.SCHOOL_YEAR = f.SCHOOL_YEAR AND k.DISTRICT_CODE IS NOT DISTINCT FROM f.DISTRICT_CODE
 AND k.SCHOOL_CODE IS NOT DISTINCT FROM f.SCHOOL_CODE AND k.dk IS NOT DISTINCT FROM f.dk AND k.sk = f.sk"""


def _labels_sql(table: str) -> str:
    return f"""SELECT DISTINCT '{table}' AS t, SCHOOL_YEAR, DISTRICT_CODE, SCHOOL_CODE, dcode, scode, sid,
  {NORMALIZED_NAME_SQL.format(c="DISTRICT_NAME")} AS dk, {NORMALIZED_NAME_SQL.format(c="SCHOOL_NAME")} AS sk
  FROM ({tagged_sql(table)}) r WHERE etype = 'school'"""


SCHOOL_CODE_RECOVERY_SQL = f"""
WITH labels AS MATERIALIZED ({_labels_sql(ENROLLMENT_TABLE)} UNION ALL {_labels_sql(COMPLETION_TABLE)}),
e AS (SELECT year, etype, sid, breakdown, sum(cnt) AS num, count(*) FILTER (took) AS taken
      FROM ({_mended_sql(KEPT_ENROLLMENT_SQL, ENROLLMENT_TABLE)}) m GROUP BY ALL),
c AS (SELECT year, etype, sid, breakdown, sum(cnt) AS den, count(*) FILTER (took) AS taken
      FROM ({_mended_sql(KEPT_COMPLETION_SQL, COMPLETION_TABLE)}) m GROUP BY ALL)
SELECT e.year::INTEGER AS year, e.etype AS entity_type, e.sid AS state_id, e.breakdown, num::BIGINT AS value_numerator,
       den::BIGINT AS value_denominator, num::DOUBLE / den::DOUBLE * 100 AS value, e.taken + c.taken AS recovered_rows
FROM e JOIN c ON e.year = c.year AND e.etype = c.etype AND e.sid = c.sid AND e.breakdown = c.breakdown
WHERE num IS NOT NULL AND den > 0
"""
