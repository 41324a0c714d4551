"""The per-entity rate report kept current from two streams of landed rows.

Both raw tables are read as file streams and stacked into one stream with a
side tag.  One stateful aggregation keeps, per report key, the running
numerator and denominator sums (NULL while every count is suppressed) and
the entity's names; its state lives in the checkpoint, so a restart resumes
the totals without double counting.  In update mode each micro-batch emits
the new totals of the keys it touched, and ``foreachBatch`` merges them into
the report table, replacing only the year partitions those keys belong to.
Because the emitted figures are totals, not increments, replaying a batch
after a stop gives the same table.  The merged years are staged first, so a
stop between two year folders loses nothing: the replay publishes that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.columns import percent_rate
from ratekit.plans.prepare import KEY_COLUMNS, completion_filter, enrollment_filter, tag_rows
from ratekit.plans.report import _report_columns
from ratekit.session import fs_exists, fs_remove_own
from ratekit.sources.report_io import read_report, write_table
from ratekit.spec import COMPLETION_TABLE, DEFAULT_SPEC, ENROLLMENT_TABLE, REPORT_DDL, RateSpec
from ratekit.streaming.ingest_stream import stream_source


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _side(stream: DataFrame, cond, side: str, spec: RateSpec) -> DataFrame:
    tagged = tag_rows(stream.filter(cond), spec)
    return tagged.select(
        *KEY_COLUMNS,
        F.lit(side).alias("side"),
        "count",
        (F.col("DISTRICT_NAME") if side == "enrollment" else F.lit(None).cast("string")).alias("DISTRICT_NAME"),
        (F.col("SCHOOL_NAME") if side == "enrollment" else F.lit(None).cast("string")).alias("SCHOOL_NAME"),
    )


def running_totals(enrollment: DataFrame, completion: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Per report key: running numerator and denominator sums and names, over both (streaming) inputs."""
    rows = _side(enrollment, enrollment_filter(spec), "enrollment", spec).unionByName(
        _side(
            completion,
            completion_filter(spec) & F.col("GROUP_BY_VALUE").isin(*spec.breakdowns),
            "completion",
            spec,
        )
    )
    is_e = F.col("side") == "enrollment"
    return rows.groupBy(*KEY_COLUMNS).agg(
        F.sum(F.when(is_e, F.col("count"))).alias("value_numerator"),
        F.sum(F.when(~is_e, F.col("count"))).alias("value_denominator"),
        F.min("DISTRICT_NAME").alias("district_name"),
        F.min("SCHOOL_NAME").alias("school_name"),
    )


def report_rows(totals: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Report rows from running totals: keys with both sides, a numerator and a positive denominator."""
    ready = totals.filter(F.col("value_numerator").isNotNull() & (F.col("value_denominator") > 0))
    ready = ready.withColumn("value", percent_rate("value_numerator", "value_denominator"))
    return _report_columns(ready, spec)


def _merge_batch(out_dir: str, spec: RateSpec):
    result_path = f"{out_dir}/report"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staging = f"{out_dir}/_staging/batch_id={batch_id}"
        if fs_exists(session, f"{staging}/_SUCCESS"):
            # An earlier run stopped while it replaced year folders; its finished copy has all their rows.
            write_table(session.read.schema(REPORT_DDL).parquet(staging), result_path, partition_by=["year"])
            return
        updates = batch.persist()
        years = [r.year for r in updates.select("year").distinct().collect()]
        if years:
            merged = report_rows(updates, spec)
            if fs_exists(session, result_path):
                current = read_report(session, result_path).filter(F.col("year").isin(years))
                merged = current.join(updates.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_anti").unionByName(merged)
            write_table(merged, staging)
            write_table(session.read.schema(REPORT_DDL).parquet(staging), result_path, partition_by=["year"])
            fs_remove_own(session, staging)
        updates.unpersist()

    return merge


def run_rate_stream(
    spark: SparkSession,
    enrollment_location: str,
    completion_location: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    spec: RateSpec = DEFAULT_SPEC,
):
    """Start (or resume) the streaming report; it stops once everything landed so far is consumed.

    The stream runs in a child session whose state store is RocksDB with
    changelog checkpoints, so the running totals (one per report key) live
    on local disk and in the checkpoint rather than in executor memory; the
    caller's session settings are left as they are.  The choice is recorded
    in the checkpoint when the stream first starts.
    """
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    e = stream_source(session, enrollment_location, ENROLLMENT_TABLE, max_files_per_trigger)
    c = stream_source(session, completion_location, COMPLETION_TABLE, max_files_per_trigger)
    return (
        running_totals(e, c, spec)
        .writeStream.outputMode("update")
        .foreachBatch(_merge_batch(out_dir, spec))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def streaming_rate_report(
    spark: SparkSession,
    enrollment_location: str,
    completion_location: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Run the report stream over everything landed so far and return the current report."""
    query = run_rate_stream(spark, enrollment_location, completion_location, out_dir, max_files_per_trigger, spec)
    query.awaitTermination()
    return read_report(spark, f"{out_dir}/report")
