"""Sinks and scans for published tables.

Reports are written as Parquet with declared types (optionally partitioned
by year, with dynamic partition overwrite so a rerun replaces only the years
it wrote) and read back with a declared schema, never inferred, so codes keep
their leading zeros.  The text export renders every column as text, orders
rows with a range-partitioned sort and writes CSV with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.session import check_replaceable, fs_create, mark_output, setting
from ratekit.spec import REPORT_COLUMNS, REPORT_DDL


#: Partitions that a task writes side by side; only the rows of further ones are sorted by partition.
OPEN_PARTITIONS = 50


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] | None = None,
    fmt: str = "parquet", options: dict[str, object] | None = None,
) -> None:
    """Write a table, replacing earlier output (only the written partitions when partitioned).

    Only an absent or empty location, or an earlier output of this library,
    is replaced; anything else raises ``ForeignOutputError``.
    """
    spark = df.sparkSession
    check_replaceable(spark, path)
    if partition_by:
        # Partitioned writes keep the folder, so claiming it first covers a run that stops mid-write.
        mark_output(spark, path)
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    # Without open files for each partition, a task would sort all its rows, in memory or on disk, before it writes.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS):
        writer.save(path)
    mark_output(spark, path)


def read_with_schema(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """Read a published table with a declared schema (no inference)."""
    reader = spark.read.schema(ddl).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return reader.load(path)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written rate report back with the report's twelve declared columns, in report order."""
    return read_with_schema(spark, path, REPORT_DDL, fmt).select(*REPORT_COLUMNS)


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as text; NULL stays NULL. Doubles print the shortest text that reads back exactly."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


HEADER_FILE = "header.csv"
#: Quotes are doubled and spaces kept; an empty field is NULL, an empty text a pair of quotes.
EXPORT_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_order() -> list:
    """Entity type descending, then district, school, group and code ascending, NULLs last."""
    return [
        F.col("entity_type").desc_nulls_last(),
        F.col("district_name").asc_nulls_last(),
        F.col("school_name").asc_nulls_last(),
        F.col("breakdown").asc_nulls_last(),
        F.col("state_id").asc_nulls_last(),
    ]


def export_report_text(report: DataFrame, path: str) -> DataFrame:
    """Write the report as ordered text CSV with a header line, replacing earlier output.

    The sort is a distributed range sort, so part files concatenated in name
    order give the full ordering.  The header line is a small file of its own
    whose name sorts first: all files in name order are one CSV text.
    """
    ordered = report.select(*REPORT_COLUMNS).orderBy(*export_order())
    text = stringify_columns(ordered)
    write_table(text, path, fmt="csv", options=EXPORT_FORMAT | {"nullValue": "", "emptyValue": '""'})
    fs_create(report.sparkSession, f"{path}/{HEADER_FILE}", ",".join(REPORT_COLUMNS) + "\n")
    return text


def read_text_export(spark: SparkSession, path: str, columns: tuple[str, ...] = REPORT_COLUMNS) -> DataFrame:
    """Read a text export back with every column as text, exactly as written: spaces, line breaks, quotes and
    empty texts are kept, and NULL stays NULL.  As texts may hold line breaks, a file is read in one task."""
    ddl = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(ddl)
        .option("pathGlobFilter", "part-*")
        .option("multiLine", True)
        # The reader calls an empty field by this name, so that no text is taken for NULL.
        .options(**EXPORT_FORMAT, nullValue="\0null\0", emptyValue="")
        .csv(path)
    )
