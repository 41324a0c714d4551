"""Continuous ingest of landed raw files with Structured Streaming.

New files under a landing location are read as a stream with the declared
raw schema; each micro-batch is validated exactly as the batch ingest does
and written with ``foreachBatch`` to one folder per batch id, replaced
whole.  A micro-batch that is replayed after a stop (its offsets are in the
checkpoint, its commit is not) rewrites its own folder, so the outputs hold
every row exactly once whatever the batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratekit.plans.ingest import INGEST_KINDS, split_rows, typed_schema
from ratekit.session import fs_exists, fs_is_file
from ratekit.sources.raw import one_column_per_name
from ratekit.sources.report_io import write_table


def stream_source(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None):
    """A file stream of a raw table stored at ``location`` (a folder of files or one Parquet file).

    The columns of all files come from their footers (metadata only) and are
    declared to the stream, so no inference runs per batch; spellings of one
    header that differ in white space are put together.
    """
    if fs_is_file(spark, location):
        folder, glob = location.rsplit("/", 1)
    else:
        folder, glob = location, None
    schema: StructType = spark.read.option("mergeSchema", True).parquet(location).schema
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return one_column_per_name(reader.parquet(folder))


def _write_batch(table: str, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        valid, quarantined = split_rows(batch, table)
        write_table(valid, f"{out_dir}/typed/batch_id={batch_id}")
        write_table(quarantined, f"{out_dir}/quarantine/batch_id={batch_id}")

    return write


def run_stream_ingest(
    spark: SparkSession,
    location: str,
    table: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume from ``out_dir``/_checkpoint) the ingest stream; returns the query.

    With ``available_now`` the query consumes everything landed so far in
    micro-batches and stops, which is how a scheduled incremental load runs.
    """
    stream = stream_source(spark, location, table, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_write_batch(table, out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .queryName(f"ingest_{table}_{abs(hash(out_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_output(spark: SparkSession, out_dir: str, table: str, part: str = "typed") -> DataFrame:
    """The typed table (or quarantine) written by the stream so far."""
    columns = INGEST_KINDS[table][3]
    if part == "typed":
        ddl = ", ".join(f"{c} {t}" for c, t in typed_schema(table)) + ", batch_id bigint"
        path = f"{out_dir}/typed"
        if not fs_exists(spark, path):
            return spark.createDataFrame([], ddl).select(*columns)
        return spark.read.schema(ddl).parquet(path).select(*columns)
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")


def stream_ingest(
    spark: SparkSession, location: str, table: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the ingest stream to the end of what has landed, then return its typed table."""
    query = run_stream_ingest(spark, location, table, out_dir, max_files_per_trigger)
    query.awaitTermination()
    return read_stream_output(spark, out_dir, table)

