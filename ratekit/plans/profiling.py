"""Profiles of the two raw count tables: types, NULLs, duplicates, head and tail, distinct values.

Each job reads a raw table as stored and returns rows instead of printing.
The de-duplication job also writes each de-duplicated raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.operators.profile import (
    approx_distinct_columns,
    null_and_duplicate_counts,
    profile_head,
    profile_tail,
    repeated_rows,
)
from ratekit.spec import COMPLETION_COLUMNS, COMPLETION_TABLE, ENROLLMENT_COLUMNS, ENROLLMENT_TABLE

LINEAGE_ORDER_COLUMN = "ingested_at"


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: stored type, NULL count, and the table's exact-duplicate count."""
    parts = [null_and_duplicate_counts(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """First rows in landing order (ingested_at, then every column), numbered from 1."""
    first = LINEAGE_ORDER_COLUMN if LINEAGE_ORDER_COLUMN in df.columns else None
    return profile_head(df, n, first)


def tail_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Last rows in landing order, still ascending, numbered from 1."""
    first = LINEAGE_ORDER_COLUMN if LINEAGE_ORDER_COLUMN in df.columns else None
    return profile_tail(df, n, first)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every distinct row that occurs at least twice, with its number of copies."""
    return repeated_rows(df).withColumn("copies", F.col("copies").cast("bigint"))


def dedup_stats(table_name: str, raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """Rows in and out per delivered file, from the raw table and its de-duplicated copy."""
    rows_in = raw.groupBy("file_name").agg(F.count("*").cast("bigint").alias("rows_in"))
    rows_out = deduped.groupBy("file_name").agg(F.count("*").cast("bigint").alias("rows_out"))
    return (
        rows_in.join(rows_out, rows_in["file_name"].eqNullSafe(rows_out["file_name"]), "left")
        .select(
            F.lit(table_name).alias("table_name"),
            rows_in["file_name"],
            "rows_in",
            F.coalesce("rows_out", F.lit(0).cast("bigint")).alias("rows_out"),
        )
        .withColumn("repeats_removed", F.col("rows_in") - F.col("rows_out"))
    )


def approx_distinct_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [approx_distinct_columns(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _q(c: str) -> str:
    return '"' + c + '"'


def _dtype(c: str) -> str:
    return "timestamp" if c == "ingested_at" else "string"


def _quality_sql(table: str, cols: tuple[str, ...]) -> str:
    dups = f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d)"
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, {i + 1} AS column_position, '{c}' AS column_name, "
        f"'{_dtype(c)}' AS data_type, count(*) FILTER (WHERE {_q(c)} IS NULL)::BIGINT AS null_count, "
        f"({dups})::BIGINT AS duplicate_rows FROM {table}"
        for i, c in enumerate(cols)
    )


QUALITY_REPORT_SQL = (
    _quality_sql(ENROLLMENT_TABLE, ENROLLMENT_COLUMNS)
    + "\nUNION ALL\n"
    + _quality_sql(COMPLETION_TABLE, COMPLETION_COLUMNS)
)


def _order_sql(cols: tuple[str, ...], desc: bool = False) -> str:
    ordered = ["ingested_at"] + [c for c in cols if c != "ingested_at"]
    suffix = "DESC NULLS LAST" if desc else "ASC NULLS FIRST"
    return ", ".join(f"{_q(c)} {suffix}" for c in ordered)


PROFILE_HEAD_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_order_sql(ENROLLMENT_COLUMNS)}))::INTEGER AS row_number, *
FROM (SELECT * FROM {ENROLLMENT_TABLE} ORDER BY {_order_sql(ENROLLMENT_COLUMNS)} LIMIT 5) h"""

PROFILE_TAIL_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_order_sql(COMPLETION_COLUMNS)}))::INTEGER AS row_number, *
FROM (SELECT * FROM {COMPLETION_TABLE} ORDER BY {_order_sql(COMPLETION_COLUMNS, desc=True)} LIMIT 5) t"""

DUPLICATE_ROWS_SQL = f"""
SELECT *, count(*)::BIGINT AS copies FROM {COMPLETION_TABLE} GROUP BY ALL HAVING count(*) >= 2"""


def _dedup_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, i.file_name, i.n::BIGINT AS rows_in, o.n::BIGINT AS rows_out,
       (i.n - o.n)::BIGINT AS repeats_removed
FROM (SELECT file_name, count(*) AS n FROM {table} GROUP BY 1) i
JOIN (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT * FROM {table}) d GROUP BY 1) o
  ON i.file_name IS NOT DISTINCT FROM o.file_name"""


RAW_DEDUP_SQL = _dedup_sql(ENROLLMENT_TABLE) + "\nUNION ALL\n" + _dedup_sql(COMPLETION_TABLE)
