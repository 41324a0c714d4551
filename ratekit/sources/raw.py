"""Readers for the landed raw count tables and the warehouse tables.

Raw agency files are read as text only: a declared all-string schema means no
inference pass over the data and no leading zeros lost from codes.  The
landing zone stores each raw table as Parquet (one folder or file per table);
``csv_scan`` reads agency CSV deliveries directly with the same layout.
"""

from __future__ import annotations

import csv
import io
import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ratekit.session import fs_exists
from ratekit.spec import (
    COMPLETION_COLUMNS,
    COMPLETION_TABLE,
    ENROLLMENT_COLUMNS,
    ENROLLMENT_TABLE,
)

LINEAGE_TIMESTAMP = "ingested_at"


def table_path(data_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` under ``data_dir``: ``name.parquet`` if present, else ``name``."""
    candidate = f"{data_dir.rstrip('/')}/{name}.parquet"
    if spark is not None:
        return candidate if fs_exists(spark, candidate) else f"{data_dir.rstrip('/')}/{name}"
    return candidate if os.path.exists(candidate) else f"{data_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a data folder."""
    return spark.read.parquet(table_path(data_dir, name, spark))


def read_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ENROLLMENT_TABLE)


def read_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPLETION_TABLE)


def raw_text_schema(columns: tuple[str, ...] | list[str]) -> StructType:
    """Declared schema of a raw table: every agency column text, ingested_at a timestamp."""
    return StructType(
        [
            StructField(c, TimestampType() if c == LINEAGE_TIMESTAMP else StringType(), True)
            for c in columns
        ]
    )


ENROLLMENT_SCHEMA = raw_text_schema(ENROLLMENT_COLUMNS)
COMPLETION_SCHEMA = raw_text_schema(COMPLETION_COLUMNS)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every column name ('DISTRICT_CODE ' -> 'DISTRICT_CODE')."""
    return df.toDF(*[c.strip() for c in df.columns])


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    multiline: bool = False,
    infer: bool = False,
) -> DataFrame:
    """Read agency CSV files with a header.

    With ``schema`` the columns are taken as declared (no inference job);
    without it every column is read as text, or, with ``infer``, typed by an
    inference pass (for profiling only: inference can strip leading zeros
    from codes).  ``multiline`` handles quoted line breaks, including one
    inside a header, at the cost of reading each file in one task.
    """
    reader = spark.read.option("header", True).option("multiLine", multiline).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add the lineage columns a landing zone records, from the scan's file metadata, when absent:
    file_name (the delivered file's name) and ingested_at (when the file landed)."""
    if "file_name" not in [c.strip() for c in df.columns]:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    if "ingested_at" not in [c.strip() for c in df.columns]:
        df = df.withColumn("ingested_at", F.col("_metadata.file_modification_time"))
    return df


class MissingColumnsError(ValueError):
    """A required column is absent or appears twice."""


def require_names(names: list[str] | tuple[str, ...], required: tuple[str, ...], where: str) -> None:
    """Fail when a required column is missing or ambiguous among trimmed header ``names``."""
    trimmed = [c.strip() for c in names]
    problems = [need for need in required if trimmed.count(need) != 1]
    if problems:
        raise MissingColumnsError(f"{where}: missing or ambiguous required columns {problems}")


def require_columns(df: DataFrame, required: tuple[str, ...], table: str) -> DataFrame:
    """Trim header names and fail when a required column is missing or ambiguous."""
    require_names(df.columns, required, table)
    return trim_headers(df)


#: A header may run over so many lines, where quoted column names hold line breaks.
MOST_HEADER_LINES = 100


def header_catalogue(spark: SparkSession, location: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``location`` by their header (column names as written), from one pass over all files.

    Every file is a task of its own, so the place of a line in its task is its
    place in the file, and only first lines reach the driver.  Files without a
    line have the header ``()``.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", session.conf.get("spark.sql.files.maxPartitionBytes"))
    lines = session.read.option("recursiveFileLookup", True).text(location)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    first = (
        lines.select("value", place.alias("line"), F.input_file_name().alias("file"), "_metadata.file_block_start")
        .filter((F.col("file_block_start") == 0) & (F.col("line") < MOST_HEADER_LINES))
        .groupBy("file")
        .agg(F.sort_array(F.collect_list(F.struct("line", "value"))).alias("lines"))
        # Only lines up to the one that closes the header's quotes are needed.
        .select("file", F.aggregate(
            "lines", F.lit(""),
            lambda text, line: F.when(
                (text != "") & (F.length(F.regexp_replace(text, '[^"]', "")) % 2 == 0), text
            ).otherwise(F.concat(text, line["value"], F.lit("\n"))),
        ).alias("header"))
    )
    headers = {r.file: r.header for r in first.toLocalIterator()}
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(lines.inputFiles()):
        names = next(csv.reader(io.StringIO(headers.get(file, ""), newline="")), [])
        by_header.setdefault(tuple(names), []).append(unquote(file))
    return by_header


def read_landed_csv(
    spark: SparkSession, location: str, required: tuple[str, ...] = (), multiline: bool = True
) -> DataFrame:
    """Agency CSV deliveries under ``location`` as a raw table: every column text, plus file_name and
    ingested_at from the files.

    Deliveries differ in column order and in white space around headers, so
    files are read by their own header and put together by trimmed column
    name, never by position.  Every file must have each ``required`` column
    once.  Empty fields are NULL.  ``multiline`` allows line breaks in
    values; a file is then read in one task.
    """
    parts = []
    for header, files in header_catalogue(spark, location).items():
        require_names(header, required, files[0])
        if header:
            part = trim_headers(csv_scan(spark, files, raw_text_schema(header), multiline))
            texts = [F.nullif(F.col(c), F.lit("")).alias(c) for c in part.columns]
            parts.append(with_file_lineage(part).select(*texts, "file_name", "ingested_at"))
    if not parts:
        raise FileNotFoundError(f"no CSV rows under {location}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def one_column_per_name(df: DataFrame) -> DataFrame:
    """Put columns whose names differ only in surrounding white space together under the trimmed name.

    Files of one table may spell a header differently, so each row has its
    value under one spelling; a row with values under two is an error.
    """
    spellings: dict[str, list[str]] = {}
    for column in df.columns:
        spellings.setdefault(column.strip(), []).append(column)
    columns = []
    for name, spelled in spellings.items():
        own = [F.col(f"`{c}`") for c in spelled]
        value = own[0]
        if len(own) > 1:
            filled = sum((c.isNotNull().cast("int") for c in own[1:]), own[0].isNotNull().cast("int"))
            twice = F.raise_error(F.lit(f"two columns named {name} in one file")).cast(df.schema[spelled[0]].dataType)
            value = F.when(filled > 1, twice).otherwise(F.coalesce(*own))
        columns.append(value.alias(name))
    return df.select(*columns)


def read_landed_parquet(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw table of Parquet deliveries whose files may differ in column order and header white space."""
    return one_column_per_name(spark.read.option("mergeSchema", True).parquet(table_path(data_dir, table, spark)))
