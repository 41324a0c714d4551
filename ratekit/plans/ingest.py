"""Landing raw count rows as typed, validated tables with a quarantine.

The raw agency columns are read with a declared all-text schema (no
inference), header names are trimmed and required columns checked, every
row is validated, valid rows are typed and invalid rows go, with their first
failed rule, to a quarantine table.

Restart safety: both outputs are partitioned by ``file_name`` and written
with dynamic partition overwrite, and a ledger records each file after its
rows are committed.  A rerun processes exactly the files missing from the
ledger; if a run stopped after writing a file's rows but before recording
it, the rerun rewrites that file's partitions instead of appending them
again, so no file is skipped or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.columns import digit_count
from ratekit.plans.validation import rejection_reason, rejection_reason_sql, strip_ws
from ratekit.session import fs_exists
from ratekit.sources.raw import require_columns
from ratekit.sources.report_io import write_table
from ratekit.spec import (
    COMPLETION_REQUIRED,
    COMPLETION_TABLE,
    ENROLLMENT_REQUIRED,
    ENROLLMENT_TABLE,
)

ENROLLMENT_TYPED_COLUMNS = (
    "school_year",
    "district_code",
    "school_code",
    "district_name",
    "school_name",
    "group_by",
    "group_by_value",
    "initial_enrollment",
    "institution_level",
    "student_count",
    "suppressed",
    "file_name",
    "ingested_at",
)
COMPLETION_TYPED_COLUMNS = (
    "school_year",
    "district_code",
    "school_code",
    "district_name",
    "school_name",
    "group_by",
    "group_by_value",
    "cohort",
    "timeframe",
    "completion_status",
    "student_count",
    "suppressed",
    "file_name",
    "ingested_at",
)

MOST_FILES_IN_FILTER = 1000
LEDGER_DDL = "table_name string, file_name string, rows bigint, processed_at timestamp"


def _opt(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def typed_enrollment(valid: DataFrame) -> DataFrame:
    """Valid enrollment rows in the typed layout."""
    return valid.select(
        F.col("SCHOOL_YEAR").alias("school_year"),
        strip_ws("DISTRICT_CODE").alias("district_code"),
        strip_ws("SCHOOL_CODE").alias("school_code"),
        F.col("DISTRICT_NAME").alias("district_name"),
        F.col("SCHOOL_NAME").alias("school_name"),
        _opt(valid, "GROUP_BY").alias("group_by"),
        F.col("GROUP_BY_VALUE").alias("group_by_value"),
        F.col("INITIAL_ENROLLMENT").alias("initial_enrollment"),
        _opt(valid, "INSTITUTION_LEVEL").alias("institution_level"),
        digit_count("STUDENT_COUNT").alias("student_count"),
        (F.col("STUDENT_COUNT") == "*").alias("suppressed"),
        F.col("file_name"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
    )


def typed_completion(valid: DataFrame) -> DataFrame:
    """Valid completion rows in the typed layout."""
    return valid.select(
        F.col("SCHOOL_YEAR").alias("school_year"),
        strip_ws("DISTRICT_CODE").alias("district_code"),
        strip_ws("SCHOOL_CODE").alias("school_code"),
        _opt(valid, "DISTRICT_NAME").alias("district_name"),
        F.col("SCHOOL_NAME").alias("school_name"),
        _opt(valid, "GROUP_BY").alias("group_by"),
        F.col("GROUP_BY_VALUE").alias("group_by_value"),
        F.col("COHORT").cast("int").alias("cohort"),
        F.col("TIMEFRAME").alias("timeframe"),
        F.col("COMPLETION_STATUS").alias("completion_status"),
        digit_count("STUDENT_COUNT").alias("student_count"),
        (F.col("STUDENT_COUNT") == "*").alias("suppressed"),
        F.col("file_name"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
    )


INGEST_KINDS = {
    ENROLLMENT_TABLE: (ENROLLMENT_REQUIRED, False, typed_enrollment, ENROLLMENT_TYPED_COLUMNS),
    COMPLETION_TABLE: (COMPLETION_REQUIRED, True, typed_completion, COMPLETION_TYPED_COLUMNS),
}


def typed_as_raw(typed: DataFrame, table: str) -> DataFrame:
    """A landed typed table in the raw column layout, so the rate jobs can run on landed rows.

    Counts go back to text ('*' for suppressed rows); codes are the trimmed
    codes the ingest kept.
    """
    cols = [
        F.col("school_year").alias("SCHOOL_YEAR"),
        F.col("district_code").alias("DISTRICT_CODE"),
        F.col("school_code").alias("SCHOOL_CODE"),
        F.col("district_name").alias("DISTRICT_NAME"),
        F.col("school_name").alias("SCHOOL_NAME"),
        F.col("group_by").alias("GROUP_BY"),
        F.col("group_by_value").alias("GROUP_BY_VALUE"),
    ]
    if table == ENROLLMENT_TABLE:
        cols += [
            F.col("initial_enrollment").alias("INITIAL_ENROLLMENT"),
            F.col("institution_level").alias("INSTITUTION_LEVEL"),
        ]
    else:
        cols += [
            F.col("cohort").cast("string").alias("COHORT"),
            F.col("timeframe").alias("TIMEFRAME"),
            F.col("completion_status").alias("COMPLETION_STATUS"),
        ]
    count_text = F.when(F.col("suppressed"), F.lit("*")).otherwise(F.col("student_count").cast("string"))
    return typed.select(*cols, count_text.alias("STUDENT_COUNT"), "file_name", "ingested_at")


def split_rows(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantined raw rows with ``reason``) for one raw table."""
    required, with_cohort, to_typed, _ = INGEST_KINDS[table]
    checked = require_columns(raw, required, table).withColumn("reason", rejection_reason(with_cohort))
    valid = to_typed(checked.filter(F.col("reason").isNull()))
    quarantined = checked.filter(F.col("reason").isNotNull())
    return valid, quarantined


def quarantine_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rejected raw rows per table, delivered file and first failed rule."""
    out = None
    for table, raw in tables.items():
        _, quarantined = split_rows(raw, table)
        part = quarantined.groupBy("file_name", "reason").agg(F.count("*").cast("bigint").alias("rows")).select(
            F.lit(table).alias("table_name"), "file_name", "reason", "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if fs_exists(spark, path):
        return spark.read.schema(LEDGER_DDL).parquet(path)
    return spark.createDataFrame([], LEDGER_DDL)


def _of_files(rows: DataFrame, names: list[str]) -> DataFrame:
    """The rows of some delivered files: a filter for the scan, or a join where the list would swell the plan."""
    if len(names) <= MOST_FILES_IN_FILTER:
        return rows.filter(F.col("file_name").isin(names))
    return rows.join(rows.sparkSession.createDataFrame([(n,) for n in names], "file_name string"), "file_name", "left_semi")


def ingest(spark: SparkSession, raw: DataFrame, table: str, out_dir: str) -> DataFrame:
    """Land ``raw`` into ``out_dir``/typed and ``out_dir``/quarantine; returns the typed table.

    Only files absent from the ledger are processed.  A first, narrow pass
    (file name and the validated columns only) counts each new file's rows
    and rejected rows; the list of new files is metadata (one row per
    delivered file), so it is gathered on the driver and pushed into the scan
    as a filter.  The full pass then writes the typed rows, and the
    quarantine is scanned for only when some new file has rejected rows.
    """
    required, with_cohort, _, _ = INGEST_KINDS[table]
    typed_path, quarantine_path, ledger_path = (f"{out_dir}/typed", f"{out_dir}/quarantine", f"{out_dir}/_ledger")
    done = _read_ledger(spark, ledger_path).filter(F.col("table_name") == table).select("file_name")
    checked = require_columns(raw, required, table)
    pending = (
        checked.groupBy("file_name")
        .agg(
            F.count("*").cast("bigint").alias("rows"),
            F.count_if(rejection_reason(with_cohort).isNotNull()).alias("rejected"),
        )
        .join(done, "file_name", "left_anti")
    )
    new_files = pending.collect()
    if new_files:
        names = [r.file_name for r in new_files]
        valid, quarantined = split_rows(_of_files(checked, names), table)
        outputs = [(valid, typed_path)]
        with_rejects = [r.file_name for r in new_files if r.rejected]
        if with_rejects:
            outputs.append((_of_files(quarantined, with_rejects), quarantine_path))
        for df, path in outputs:
            write_table(df, path, partition_by=["file_name"])
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame(
            [(table, r.file_name, r.rows, now) for r in new_files], LEDGER_DDL
        ).write.mode("append").parquet(ledger_path)
    return read_typed(spark, out_dir, table)


def read_typed(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The typed table landed under ``out_dir`` by ``ingest``, with its declared types."""
    typed_ddl = ", ".join(f"{c} {t}" for c, t in typed_schema(table))
    return spark.read.schema(typed_ddl).parquet(f"{out_dir}/typed").select(*INGEST_KINDS[table][3])


def typed_schema(table: str) -> list[tuple[str, str]]:
    types = {"student_count": "bigint", "suppressed": "boolean", "ingested_at": "timestamp", "cohort": "int"}
    return [(c, types.get(c, "string")) for c in INGEST_KINDS[table][3]]


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _typed_sql(table: str) -> str:
    with_cohort = table == COMPLETION_TABLE
    ws = "'^\\\\s+|\\\\s+$', '', 'g'"
    middle = (
        "COHORT::INTEGER AS cohort, TIMEFRAME AS timeframe, COMPLETION_STATUS AS completion_status,"
        if with_cohort
        else "INITIAL_ENROLLMENT AS initial_enrollment, INSTITUTION_LEVEL AS institution_level,"
    )
    return f"""
SELECT SCHOOL_YEAR AS school_year, regexp_replace(DISTRICT_CODE, {ws}) AS district_code,
       regexp_replace(SCHOOL_CODE, {ws}) AS school_code, DISTRICT_NAME AS district_name,
       SCHOOL_NAME AS school_name, GROUP_BY AS group_by, GROUP_BY_VALUE AS group_by_value, {middle}
       CASE WHEN regexp_full_match(STUDENT_COUNT, '[0-9]+') THEN TRY_CAST(STUDENT_COUNT AS BIGINT) END AS student_count,
       STUDENT_COUNT = '*' AS suppressed, file_name, ingested_at
FROM {table} WHERE ({rejection_reason_sql(with_cohort)}) IS NULL"""


ENROLLMENT_INGEST_SQL = _typed_sql(ENROLLMENT_TABLE)
COMPLETION_INGEST_SQL = _typed_sql(COMPLETION_TABLE)

QUARANTINE_SUMMARY_SQL = f"""
SELECT table_name, file_name, reason, count(*)::BIGINT AS rows FROM (
  SELECT '{ENROLLMENT_TABLE}' AS table_name, file_name, {rejection_reason_sql(False)} AS reason
  FROM {ENROLLMENT_TABLE}
  UNION ALL
  SELECT '{COMPLETION_TABLE}', file_name, {rejection_reason_sql(True)} FROM {COMPLETION_TABLE}) q
WHERE reason IS NOT NULL GROUP BY ALL"""
