"""Runnable jobs: each reads the stored tables under a data folder and returns its result.

Every job is a function of ``(spark, data_dir, ...)`` with keyword parameters
for its options; the heavy lifting lives in ``ratekit.plans`` (DataFrame in,
DataFrame out).  Jobs that publish a table write it under ``out_dir`` (a
fresh folder inside the session's shared folder when not given) and return
the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.plans import (
    analytics, audits, comparisons, disclosure, history, mixes, models, profiles, profiling, recovery, refresh, repair,
    resolution, warehouse,
)
from ratekit.plans import ingest as ingest_plans
from ratekit.plans import report as report_plans
from ratekit.plans.year_versions import publications, publish_years, read_years, undo_years
from ratekit.operators.profile import without_repeats
from ratekit.session import new_output_dir, stored
from ratekit.sources.raw import (
    read_completion, read_enrollment, read_landed_csv, read_landed_parquet, read_table, table_path,
)
from ratekit.sources.report_io import export_report_text, read_report, read_text_export, write_table
from ratekit.spec import (
    COMPLETION_REQUIRED, COMPLETION_TABLE, DEFAULT_SPEC, ENROLLMENT_REQUIRED, ENROLLMENT_TABLE, RateSpec,
)
from ratekit.streaming import ingest_stream, rate_stream


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_enrollment(spark, data_dir), read_completion(spark, data_dir)


def report_by_entity(
    spark: SparkSession, data_dir: str, spec: RateSpec = DEFAULT_SPEC, report_path: str | None = None
) -> DataFrame:
    """The per-entity rate report: read from ``report_path`` when it was published there (year
    partitions, so year filters prune files), else computed lazily from the raw tables."""
    if report_path:
        return read_report(spark, report_path)
    e, c = _raw(spark, data_dir)
    return report_plans.rate_report_by_entity(e, c, spec)


def rate_report_by_entity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, spec: RateSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish the per-entity rate report partitioned by year; returns the written table."""
    path = out_dir or new_output_dir(spark, "rate_report_by_entity")
    write_table(report_by_entity(spark, data_dir, spec), path, partition_by=["year"])
    return read_report(spark, path)


def rate_report(
    spark: SparkSession,
    data_dir: str,
    school_year: str = "2020-21",
    out_dir: str | None = None,
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Publish the original one-year report (name-pooled, collapsed), replacing earlier output."""
    e, c = _raw(spark, data_dir)
    path = out_dir or new_output_dir(spark, "rate_report")
    write_table(report_plans.rate_report(e, c, school_year, spec), path)
    return read_report(spark, path)


def school_code_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, spec: RateSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish the per-entity rates with missing school codes recovered from the same school's other rows.

    ``out_dir`` gets the folders rate_report and unrecovered_schools, the
    schools whose code stays missing because none or several fit.
    """
    e, c = _raw(spark, data_dir)
    path = out_dir or new_output_dir(spark, "school_code_recovery")
    codes = stored(recovery.recovered_codes(stored(recovery.school_labels(e, c, spec), "school_labels")), "school_codes")
    write_table(recovery.unrecovered_schools(codes), f"{path}/unrecovered_schools")
    write_table(recovery.recovered_rate_report(e, c, codes, spec), f"{path}/rate_report")
    return spark.read.parquet(f"{path}/rate_report")


def csv_rate_report(
    spark: SparkSession,
    data_dir: str,
    school_year: str = "2020-21",
    out_dir: str | None = None,
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build both rate reports from the agency's CSV files alone; returns the per-entity report.

    The files lie in ``data_dir``/postsecondary_enrollment and
    ``data_dir``/hs_completion.  ``out_dir`` gets the folders rate_report (one
    ``school_year``) and rate_report_by_entity.
    """
    path = out_dir or new_output_dir(spark, "csv_rate_report")
    # Text is parsed once; the reports then scan only the columns they need.
    e = stored(read_landed_csv(spark, f"{data_dir}/{ENROLLMENT_TABLE}", ENROLLMENT_REQUIRED), "csv_enrollment")
    c = stored(read_landed_csv(spark, f"{data_dir}/{COMPLETION_TABLE}", COMPLETION_REQUIRED), "csv_completion")
    write_table(report_plans.rate_report(e, c, school_year, spec), f"{path}/rate_report")
    write_table(report_plans.rate_report_by_entity(e, c, spec), f"{path}/rate_report_by_entity", partition_by=["year"])
    return read_report(spark, f"{path}/rate_report_by_entity")


def joined_counts(spark: SparkSession, data_dir: str, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Row-level enrollment/completion pairs on the report's join keys, ordered by student group."""
    e, c = _raw(spark, data_dir)
    return report_plans.joined_counts(e, c, spec)


# ---------------------------------------------------------------- questions on the one-year report


def _one_year_report(spark, data_dir, school_year, spec):
    e, c = _raw(spark, data_dir)
    return report_plans.rate_report(e, c, school_year, spec)


def schools_with_rate(
    spark: SparkSession,
    data_dir: str,
    breakdown: str = "Hispanic",
    schools_only: bool = False,
    school_year: str = "2020-21",
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """How many schools have a college-going rate for one student group."""
    if schools_only:
        year = int(school_year[:4]) + 1
        return analytics.schools_with_rate(
            report_by_entity(spark, data_dir, spec), breakdown, schools_only=True, year=year
        )
    return analytics.schools_with_rate(_one_year_report(spark, data_dir, school_year, spec), breakdown)


def extreme_rates(
    spark: SparkSession, data_dir: str, breakdown: str = "Asian", school_year: str = "2020-21",
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Lowest and highest rate for one student group and the schools holding them."""
    return analytics.extreme_rates(_one_year_report(spark, data_dir, school_year, spec), breakdown)


def report_sql_view(
    spark: SparkSession, data_dir: str, school_year: str = "2020-21", out_dir: str | None = None,
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Publish the one-year report, expose it as SQL table mytable and ask the first question in SQL."""
    path = out_dir or new_output_dir(spark, "rate_report")
    rate_report(spark, data_dir, school_year, path, spec)
    return analytics.report_sql_view(spark, path)


def schools_with_rate_sentence(
    spark: SparkSession, data_dir: str, breakdown: str = "Hispanic", school_year: str = "2020-21",
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The first question's answer as a sentence."""
    counts = schools_with_rate(spark, data_dir, breakdown, school_year=school_year, spec=spec)
    return analytics.schools_with_rate_sentence(counts, breakdown)


def extreme_rates_sentences(
    spark: SparkSession, data_dir: str, breakdown: str = "Asian", school_year: str = "2020-21",
    spec: RateSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The second question's answer as two sentences."""
    return analytics.extreme_rates_sentences(
        extreme_rates(spark, data_dir, breakdown, school_year, spec), breakdown
    )


# ---------------------------------------------------------------- summaries of the per-entity report


def coverage_by_year(
    spark: SparkSession, data_dir: str,
    year: int = 2021, base: int = 365, report_path: str | None = None,
) -> DataFrame:
    """Report rows and mean rate per entity type, this year against last."""
    return analytics.coverage_by_year(report_by_entity(spark, data_dir, report_path=report_path), year, base)


def coverage_sentences(
    spark: SparkSession, data_dir: str, year: int = 2021, base: int = 365, report_path: str | None = None
) -> DataFrame:
    """The third question's answer as one sentence per entity type."""
    return analytics.coverage_sentences(coverage_by_year(spark, data_dir, year, base, report_path))


def rate_range_by_school(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Lowest and highest rate per exact school name, year and group, with how many entities share the name."""
    return analytics.rate_range_by_school(report_by_entity(spark, data_dir, report_path=report_path))


def conflicting_school_names(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """School names carried by two or more school codes in a year, with those codes."""
    return analytics.conflicting_school_names(report_by_entity(spark, data_dir, report_path=report_path))


def rate_extremes_by_breakdown(
    spark: SparkSession, data_dir: str,
    report_path: str | None = None,
) -> DataFrame:
    """Per year and group, the lowest and highest school rate and the lowest code holding each."""
    return analytics.rate_extremes_by_breakdown(report_by_entity(spark, data_dir, report_path=report_path))


def rate_change_by_entity(
    spark: SparkSession, data_dir: str,
    year: int = 2021, report_path: str | None = None,
) -> DataFrame:
    """Each entity and group's rate last year and this year, and the change in points."""
    return analytics.rate_change_by_entity(report_by_entity(spark, data_dir, report_path=report_path), year)


def rate_gaps_by_group(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Each group's rate minus the same entity's All Students rate, per year."""
    return analytics.rate_gaps_by_group(report_by_entity(spark, data_dir, report_path=report_path))


def state_summary_by_breakdown(
    spark: SparkSession, data_dir: str,
    report_path: str | None = None,
) -> DataFrame:
    """Statewide pooled and mean school rate and school count per year and group, from school rows."""
    return analytics.state_summary_by_breakdown(report_by_entity(spark, data_dir, report_path=report_path))


def district_summary_from_schools(
    spark: SparkSession, data_dir: str,
    report_path: str | None = None,
) -> DataFrame:
    """School rates rolled up to their district beside the district's own reported rate."""
    return analytics.district_summary_from_schools(report_by_entity(spark, data_dir, report_path=report_path))


def multi_year_rate(
    spark: SparkSession, data_dir: str,
    year: int = 2022, report_path: str | None = None,
) -> DataFrame:
    """Three-year pooled rate per entity and group, steadier for small groups."""
    return analytics.multi_year_rate(report_by_entity(spark, data_dir, report_path=report_path), year)


def breakdown_coverage(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Share of entities with an All Students rate that also have a rate for each group."""
    return analytics.breakdown_coverage(report_by_entity(spark, data_dir, report_path=report_path))


def entity_coverage_change(
    spark: SparkSession, data_dir: str,
    year: int = 2021, report_path: str | None = None,
) -> DataFrame:
    """Entities that gained or lost report rows between last year and this year."""
    return analytics.entity_coverage_change(report_by_entity(spark, data_dir, report_path=report_path), year)


def entity_history(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Per entity: first and last report year, years present and the years missing in between."""
    return analytics.entity_history(report_by_entity(spark, data_dir, report_path=report_path))


def rates_above_100(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Report rows with more enrollees than completers (rate above 100), with the excess."""
    return analytics.rates_above_100(report_by_entity(spark, data_dir, report_path=report_path))


def rate_confidence_intervals(
    spark: SparkSession, data_dir: str,
    z: float = 1.96, report_path: str | None = None,
) -> DataFrame:
    """Wilson interval of every report rate."""
    return analytics.rate_confidence_intervals(report_by_entity(spark, data_dir, report_path=report_path), z)


def small_cell_rates(
    spark: SparkSession, data_dir: str, min_students: int = 10, report_path: str | None = None
) -> DataFrame:
    """Share of report rows per year, entity type and group resting on fewer than ``min_students``."""
    return analytics.small_cell_rates(report_by_entity(spark, data_dir, report_path=report_path), min_students)


def cohort_completion_rates(spark: SparkSession, data_dir: str, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Four- to seven-year completion rates per entity, group and cohort."""
    return mixes.cohort_completion_rates(read_completion(spark, data_dir), spec)


def institution_level_mix(spark: SparkSession, data_dir: str, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of enrollees per institution level and its change from the year before."""
    return mixes.institution_level_mix(read_enrollment(spark, data_dir), spec)


def rate_trend_by_entity(
    spark: SparkSession, data_dir: str, min_years: int = 3, report_path: str | None = None
) -> DataFrame:
    """Least-squares slope of each entity and group's rate over the report years, flagging declines."""
    return analytics.rate_trend_by_entity(report_by_entity(spark, data_dir, report_path=report_path), min_years)


def equity_gap_summary(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Per district and year, the widest gaps between a group's rate and All Students."""
    return analytics.equity_gap_summary(report_by_entity(spark, data_dir, report_path=report_path))


def rate_volatility_screen(
    spark: SparkSession, data_dir: str, min_change: float = 20.0, min_students: int = 20,
    report_path: str | None = None,
) -> DataFrame:
    """Year-over-year swings of at least ``min_change`` points resting on fewer than ``min_students``."""
    report = report_by_entity(spark, data_dir, report_path=report_path)
    return analytics.rate_volatility_screen(report, min_change, min_students)


def mix_expected_rates(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Each school's rate against the one expected from its share of economically disadvantaged students."""
    return comparisons.mix_expected_rates(report_by_entity(spark, data_dir, report_path=report_path))


def rate_change_drivers(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Why each district's rate moved since the year before: own rates, shifts between schools, new and gone ones."""
    return comparisons.rate_change_drivers(report_by_entity(spark, data_dir, report_path=report_path))


def similar_schools(
    spark: SparkSession, data_dir: str, peers: int = 10, report_path: str | None = None
) -> DataFrame:
    """For each school, the schools statewide whose students are most alike in need, with both rates."""
    report = report_by_entity(spark, data_dir, report_path=report_path)
    return comparisons.similar_schools(stored(comparisons.need_profiles(report), "need_profiles"), peers)


def rate_distribution_histogram(
    spark: SparkSession, data_dir: str,
    report_path: str | None = None,
) -> DataFrame:
    """School rates in ten-point bins per year and group."""
    return analytics.rate_distribution_histogram(report_by_entity(spark, data_dir, report_path=report_path))


def top_districts_by_enrolled(
    spark: SparkSession, data_dir: str,
    n: int = 10, report_path: str | None = None,
) -> DataFrame:
    """The districts with the most first-fall enrollees per year (All Students)."""
    return analytics.top_districts_by_enrolled(report_by_entity(spark, data_dir, report_path=report_path), n)


def school_rank_within_district(
    spark: SparkSession, data_dir: str,
    report_path: str | None = None,
) -> DataFrame:
    """Each school's rate rank among its district's schools per year and group."""
    return analytics.school_rank_within_district(report_by_entity(spark, data_dir, report_path=report_path))


def rate_outliers(
    spark: SparkSession, data_dir: str,
    k: float = 1.5, report_path: str | None = None,
) -> DataFrame:
    """School rates outside the interquartile fences of their year and group."""
    return analytics.rate_outliers(report_by_entity(spark, data_dir, report_path=report_path), k)


def approx_schools_with_rate(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Approximate distinct schools with a rate per year and group (HLL sketches)."""
    return analytics.approx_schools_with_rate(report_by_entity(spark, data_dir, report_path=report_path))


def rate_percentiles(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Approximate quartiles and 90th percentile of school rates per year and group."""
    return analytics.rate_percentiles(report_by_entity(spark, data_dir, report_path=report_path))


def completion_status_mix(spark: SparkSession, data_dir: str, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Four-year completion outcome mix per entity, group and year."""
    return mixes.completion_status_mix(read_completion(spark, data_dir), spec)


def enrollment_timing_mix(spark: SparkSession, data_dir: str, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Enrollment timing mix per entity, group and year."""
    return mixes.enrollment_timing_mix(read_enrollment(spark, data_dir), spec)


# ---------------------------------------------------------------- profiles of the raw tables


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    e, c = _raw(spark, data_dir)
    return {ENROLLMENT_TABLE: e, COMPLETION_TABLE: c}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type and NULL count per column, and exact-duplicate rows per raw table."""
    return profiling.quality_report(_raw_tables(spark, data_dir))


def profile_head(spark: SparkSession, data_dir: str, table: str = ENROLLMENT_TABLE, n: int = 5) -> DataFrame:
    """First rows of a raw table in landing order."""
    return profiling.head_rows(read_table(spark, data_dir, table), n)


def profile_tail(spark: SparkSession, data_dir: str, table: str = COMPLETION_TABLE, n: int = 5) -> DataFrame:
    """Last rows of a raw table in landing order."""
    return profiling.tail_rows(read_table(spark, data_dir, table), n)


def duplicate_rows(spark: SparkSession, data_dir: str, table: str = COMPLETION_TABLE) -> DataFrame:
    """Distinct rows of a raw table that occur more than once, with their copies."""
    return profiling.duplicate_rows(read_table(spark, data_dir, table))


def raw_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each raw table without exact repeats; report rows in and out per delivered file."""
    base = out_dir or new_output_dir(spark, "raw_dedup")
    stats = None
    for name, raw in _raw_tables(spark, data_dir).items():
        path = f"{base}/{name}"
        write_table(without_repeats(raw), path)
        part = profiling.dedup_stats(name, raw, spark.read.parquet(path))
        stats = part if stats is None else stats.unionByName(part)
    return stats


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per column of both raw tables, from HLL sketches."""
    return profiling.approx_distinct_profile(_raw_tables(spark, data_dir))


# ---------------------------------------------------------------- audits


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required rate-job columns per raw table: exact, trimmed, missing or ambiguous."""
    return audits.schema_validation(spark, _raw_tables(spark, data_dir))


def suppression_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, suppressed rows and zero rows per raw table, school year, entity type and label."""
    return audits.suppression_profile(*_raw(spark, data_dir))


def breakdown_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw group labels outside the reported list, with counts and the label each most likely means."""
    return audits.breakdown_label_audit(*_raw(spark, data_dir))


def school_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """School codes spelled more than one way, and whether the spellings differ only cosmetically."""
    return audits.school_name_variants(*_raw(spark, data_dir))


def code_standardization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw district and school code forms that padding fills, cuts, rewrites or keeps pre-padded."""
    return audits.code_standardization_audit(*_raw(spark, data_dir))


def cohort_timeframe_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rows whose cohort does not fit their school year and timeframe."""
    return audits.cohort_timeframe_mismatch(read_completion(spark, data_dir))


def group_category_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group labels seen under more than one category or with rows missing their category."""
    return audits.group_category_check(*_raw(spark, data_dir))


def late_row_audit(spark: SparkSession, data_dir: str, grace_days: float = 7.0) -> DataFrame:
    """Rows landed later than the grace period after each school year's first row, and how late."""
    return audits.late_row_audit(*_raw(spark, data_dir), grace_days)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, school years, landing window and suppressed rows."""
    return audits.file_manifest(*_raw(spark, data_dir))


def district_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's reported count against the sum of its schools' counts, per side."""
    return audits.district_rollup_check(*_raw(spark, data_dir))


def statewide_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported statewide count against the sum of the district roll-ups, per side."""
    return audits.statewide_rollup_check(*_raw(spark, data_dir))


def suppression_disclosure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """District groups where one suppressed school count could be recovered from a published roll-up."""
    return audits.suppression_disclosure_check(*_raw(spark, data_dir))


def subgroup_suppression_plan(spark: SparkSession, data_dir: str, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Per report row, whether it helps to reveal a suppressed count, and whether to hold it back."""
    return disclosure.suppression_plan(disclosure.report_cells(*_raw(spark, data_dir), spec), spec)


def count_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, kept rows, usable keys, matched keys and report rows per school year."""
    return audits.count_funnel(*_raw(spark, data_dir))


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with kept rows on only one side of the enrollment-completion join."""
    return audits.unmatched_join_keys(*_raw(spark, data_dir))


def late_rows_impact(spark: SparkSession, data_dir: str, grace_days: float = 7.0) -> DataFrame:
    """Report figures that change once late supplement rows are counted."""
    return audits.late_rows_impact(*_raw(spark, data_dir), grace_days)


# ---------------------------------------------------------------- ingest, streams, refresh, storage


def _ingest(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None, source_format: str = "parquet"
) -> DataFrame:
    path = out_dir or new_output_dir(spark, f"{table}_ingest")
    if source_format == "csv":
        raw = read_landed_csv(spark, f"{data_dir}/{table}", ingest_plans.INGEST_KINDS[table][0])
    else:
        raw = read_landed_parquet(spark, data_dir, table)
    return ingest_plans.ingest(spark, raw, table, path)


def enrollment_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Land enrollment rows as a typed table with a quarantine; rerun-safe per delivered file.

    With ``source_format="csv"`` the rows are the agency CSV files in ``data_dir``/postsecondary_enrollment.
    """
    return _ingest(spark, data_dir, ENROLLMENT_TABLE, out_dir, source_format)


def completion_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Land completion rows as a typed table with a quarantine; rerun-safe per delivered file.

    With ``source_format="csv"`` the rows are the agency CSV files in ``data_dir``/hs_completion.
    """
    return _ingest(spark, data_dir, COMPLETION_TABLE, out_dir, source_format)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the ingest jobs reject, per table, file and first failed rule."""
    return ingest_plans.quarantine_summary(_raw_tables(spark, data_dir))


def enrollment_stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest landed enrollment files as a stream (resumable from its checkpoint)."""
    path = out_dir or new_output_dir(spark, "enrollment_stream")
    return ingest_stream.stream_ingest(
        spark, table_path(data_dir, ENROLLMENT_TABLE, spark), ENROLLMENT_TABLE, path, max_files_per_trigger
    )


def completion_stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest landed completion files as a stream (resumable from its checkpoint)."""
    path = out_dir or new_output_dir(spark, "completion_stream")
    return ingest_stream.stream_ingest(
        spark, table_path(data_dir, COMPLETION_TABLE, spark), COMPLETION_TABLE, path, max_files_per_trigger
    )


def streaming_rate_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the per-entity report current from streams of both raw tables."""
    path = out_dir or new_output_dir(spark, "streaming_rate_report")
    return rate_stream.streaming_rate_report(
        spark,
        table_path(data_dir, ENROLLMENT_TABLE, spark),
        table_path(data_dir, COMPLETION_TABLE, spark),
        path,
        max_files_per_trigger,
    )


DEFAULT_REFRESH_WATERMARK = "2023-04-01 00:00:00"


def incremental_rate_refresh(
    spark: SparkSession,
    data_dir: str,
    watermark: str = DEFAULT_REFRESH_WATERMARK,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the report as of ``watermark`` (UTC), then refresh only the years with later rows.

    A later run on the same ``out_dir`` goes on from the watermark that the last one stored.
    """
    path = out_dir or new_output_dir(spark, "incremental_rate_refresh")
    e, c = _raw(spark, data_dir)
    w = dt.datetime.fromisoformat(watermark)
    if refresh.read_watermark(spark, f"{path}/state") is None:
        refresh.load_until(spark, e, c, f"{path}/report", f"{path}/state", w)
    return refresh.refresh_report(spark, e, c, f"{path}/report", f"{path}/state")


def rate_report_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, spec: RateSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish every version of each report rate with the days it was valid, partitioned by year."""
    path = out_dir or new_output_dir(spark, "rate_report_versions")
    versions = history.rate_report_versions(*_raw(spark, data_dir), spec)
    write_table(versions, path, partition_by=["year"])
    return spark.read.schema(versions.schema).parquet(path).select(*versions.columns)


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the per-entity report as ordered all-text CSV with a header; returns the export read back."""
    path = out_dir or new_output_dir(spark, "report_export")
    export_report_text(report_by_entity(spark, data_dir), path)
    return read_text_export(spark, path)


def rate_report_export(
    spark: SparkSession, data_dir: str, school_year: str = "2020-21", out_dir: str | None = None
) -> DataFrame:
    """Publish the one-year report as ordered all-text CSV with one header line; returns the export read back."""
    path = out_dir or new_output_dir(spark, "rate_report_export")
    export_report_text(_one_year_report(spark, data_dir, school_year, DEFAULT_SPEC), path)
    return read_text_export(spark, path)


def report_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-entity report twice to one place and read it back with its declared types."""
    path = out_dir or new_output_dir(spark, "report_roundtrip")
    report = report_by_entity(spark, data_dir)
    write_table(report, path)
    write_table(report, path)
    return read_report(spark, path)


# ---------------------------------------------------------------- warehouse


def _directories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "school_directory"), read_table(spark, data_dir, "district_directory")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def entity_dimensions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derive and write the state, district and school dimension tables from the per-entity report."""
    path = out_dir or new_output_dir(spark, "entity_dimensions")
    dims = warehouse.entity_dimensions(report_by_entity(spark, data_dir))
    write_table(dims, f"{path}/all")
    written = spark.read.parquet(f"{path}/all")
    warehouse.write_dimensions(written, path)
    return written


def value_data_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve report rows to directory ids and write the facts partitioned by year."""
    path = out_dir or new_output_dir(spark, "value_data_fact")
    schools, districts = _directories(spark, data_dir)
    fact = warehouse.value_data_fact(report_by_entity(spark, data_dir), schools, districts)
    write_table(fact, path, partition_by=["year"])
    return spark.read.parquet(path).select(
        "id", "year", "entity_type", "state_id", "entity_id", "breakdown",
        "value_numerator", "value_denominator", "value", "resolved",
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary, grain and foreign key breaches in the stored fact and directory tables."""
    schools, districts = _directories(spark, data_dir)
    return warehouse.key_violations(read_table(spark, data_dir, "value_data"), schools, districts)


def warehouse_coverage_by_year(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Stored fact rows and mean rate per entity type, this year against last."""
    return warehouse.warehouse_coverage_by_year(read_table(spark, data_dir, "value_data"), year)


def value_data_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows whose rate disagrees with their own numerator and denominator."""
    return warehouse.value_data_rate_check(read_table(spark, data_dir, "value_data"))


def directory_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported school and district against its directory row(s)."""
    schools, districts = _directories(spark, data_dir)
    return warehouse.directory_match(
        report_by_entity(spark, data_dir), read_enrollment(spark, data_dir), schools, districts
    )


def _merge_facts(spark, report, schools, districts, value_data, path):
    """Resolve ``report`` and load it into the facts published by year under ``path``."""
    write_table(warehouse.value_data_fact(report, schools, districts), f"{path}/fact", partition_by=["year"])
    fact = spark.read.parquet(f"{path}/fact")
    unresolved = warehouse.load_facts(fact, value_data, f"{path}/value_data", _now())
    write_table(unresolved, f"{path}/unresolved")
    return read_years(spark, f"{path}/value_data")


def value_data_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the resolved report facts into value_data at its grain, writing only the years that they touch."""
    path = out_dir or new_output_dir(spark, "value_data_upsert")
    return _merge_facts(
        spark, report_by_entity(spark, data_dir), *_directories(spark, data_dir),
        read_table(spark, data_dir, "value_data"), path,
    )


def value_data_rollback(
    spark: SparkSession, data_dir: str, year: int = 2020, out_dir: str | None = None
) -> DataFrame:
    """Load the report into value_data, then undo that load for one data year; other years stay as loaded."""
    path = out_dir or new_output_dir(spark, "value_data_rollback")
    if not publications(spark, f"{path}/value_data"):
        publish_years(read_table(spark, data_dir, "value_data"), f"{path}/value_data")
    _merge_facts(spark, report_by_entity(spark, data_dir), *_directories(spark, data_dir), None, path)
    load = publications(spark, f"{path}/value_data")[-1]
    undo_years(spark, f"{path}/value_data", load, [year])
    return read_years(spark, f"{path}/value_data")


def value_data_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish value_data without lost and repeated facts; the removed ones go to the table ``quarantine``."""
    path = out_dir or new_output_dir(spark, "value_data_repair")
    repaired, removed = repair.value_data_repair(read_table(spark, data_dir, "value_data"), *_directories(spark, data_dir))
    warehouse.publish(removed, f"{path}/quarantine")
    warehouse.publish(repaired, f"{path}/value_data")
    return warehouse.read_current(spark, f"{path}/value_data")


def school_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one document per school: all its stored rates beside those of its district and the state."""
    path = out_dir or new_output_dir(spark, "school_profiles")
    directories = _directories(spark, data_dir)
    repaired, _ = repair.value_data_repair(read_table(spark, data_dir, "value_data"), *directories)
    profiles.publish_profiles(profiles.school_profiles(repaired, *directories), path)
    return profiles.read_profiles(spark, path)


def published_rate_revisions(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Stored rates that loading the current report would change, add or leave without support."""
    fact = warehouse.value_data_fact(report_by_entity(spark, data_dir), *_directories(spark, data_dir))
    return repair.published_rate_revisions(read_table(spark, data_dir, "value_data"), fact, tolerance)


def school_directory_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add schools seen in the raw files but missing from the school directory."""
    path = out_dir or new_output_dir(spark, "school_directory_upsert")
    schools, _ = _directories(spark, data_dir)
    seen = warehouse.raw_school_entities(*_raw(spark, data_dir))
    merged = warehouse.directory_upsert(schools, seen, _now(), {"school_type": F.lit(None).cast("string")})
    warehouse.publish(merged, path)
    return warehouse.read_current(spark, path)


def district_directory_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add districts seen in the raw files but missing from the district directory."""
    path = out_dir or new_output_dir(spark, "district_directory_upsert")
    _, districts = _directories(spark, data_dir)
    seen = warehouse.raw_district_entities(*_raw(spark, data_dir))
    warehouse.publish(warehouse.directory_upsert(districts, seen, _now()), path)
    return warehouse.read_current(spark, path)


def warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: str | None = None
) -> DataFrame | None:
    """The scheduled load, in restartable steps: ingest, report by year, directory merges, fact merge,
    key checks.  A rerun of the same ``out_dir`` after a stop skips the steps that finished; after a whole
    run it loads what has landed since on top of the last published tables.

    ``stop_after`` names a step after which the run stops (returning None),
    for running a load in parts.
    """
    path = out_dir or new_output_dir(spark, "warehouse_load")
    steps = warehouse.Steps(spark, path, stop_after)
    try:
        return _load_steps(spark, data_dir, path, steps)
    except warehouse.StopRequested:
        return None


def _load_steps(spark: SparkSession, data_dir: str, path: str, steps) -> DataFrame:
    steps.run("ingest_enrollment", lambda: _ingest(spark, data_dir, ENROLLMENT_TABLE, f"{path}/enrollment"))
    steps.run("ingest_completion", lambda: _ingest(spark, data_dir, COMPLETION_TABLE, f"{path}/completion"))

    def landed(table: str) -> DataFrame:
        typed = ingest_plans.read_typed(spark, f"{path}/{_short(table)}", table)
        return ingest_plans.typed_as_raw(typed, table)

    def report_step():
        e, c = landed(ENROLLMENT_TABLE), landed(COMPLETION_TABLE)
        write_table(report_plans.rate_report_by_entity(e, c), f"{path}/report", partition_by=["year"])

    steps.run("report", report_step)
    schools, districts = _directories(spark, data_dir)

    def schools_step():
        seen = warehouse.raw_school_entities(landed(ENROLLMENT_TABLE), landed(COMPLETION_TABLE))
        known = warehouse.current_or(spark, f"{path}/school_directory", schools)
        merged = warehouse.directory_upsert(known, seen, _now(), {"school_type": F.lit(None).cast("string")})
        warehouse.publish(merged, f"{path}/school_directory")

    def districts_step():
        seen = warehouse.raw_district_entities(landed(ENROLLMENT_TABLE), landed(COMPLETION_TABLE))
        known = warehouse.current_or(spark, f"{path}/district_directory", districts)
        warehouse.publish(warehouse.directory_upsert(known, seen, _now()), f"{path}/district_directory")

    steps.run("school_directory", schools_step)
    steps.run("district_directory", districts_step)
    merged_schools = warehouse.read_current(spark, f"{path}/school_directory").drop("is_new")
    merged_districts = warehouse.read_current(spark, f"{path}/district_directory").drop("is_new")
    steps.run(
        "value_data",
        lambda: _merge_facts(
            spark, read_report(spark, f"{path}/report"), merged_schools, merged_districts,
            read_table(spark, data_dir, "value_data"), path,
        ),
    )
    value_data = read_years(spark, f"{path}/value_data")
    steps.run(
        "key_violations",
        lambda: write_table(
            warehouse.key_violations(value_data, merged_schools, merged_districts), f"{path}/key_violations"
        ),
    )
    steps.finish()
    return value_data


def _short(table: str) -> str:
    return "enrollment" if table == ENROLLMENT_TABLE else "completion"


# ---------------------------------------------------------------- resolution and models


def school_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster school codes that share a normalized name within a district."""
    return resolution.school_entity_resolution(*_raw(spark, data_dir))


def suppression_imputation(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Fit suppressed school cells to district roll-ups and school totals (IPF)."""
    return models.suppression_imputation(*_raw(spark, data_dir), tolerance=tolerance)


def suppressed_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict suppressed raw counts from a model trained on the known counts."""
    return models.suppressed_count_model(*_raw(spark, data_dir))


def rate_anomaly_model(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Score the newest year's rates against each entity and group's history."""
    schools, districts = _directories(spark, data_dir)
    return models.rate_anomaly_model(
        report_by_entity(spark, data_dir), read_table(spark, data_dir, "value_data"), schools, districts, threshold
    )
