"""Questions and summaries over a rate report.

Every function takes a rate report DataFrame (the twelve report columns) and
returns a small result.  Each is one or two grouped aggregates with map-side
partial aggregation; windows are used only where a partition is one entity
or one district (bounded size), and per-year rankings use a top-k window
that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.functions.columns import percent_rate
from ratekit.functions.text import two_decimals
from ratekit.plans.prepare import REPORTED_BREAKDOWNS_SQL, tagged_sql
from ratekit.plans.report import RATE_REPORT_BY_ENTITY_SQL, RATE_REPORT_SQL
from ratekit.sources.report_io import read_report
from ratekit.spec import DEFAULT_SPEC, RateSpec


def _schools(report: DataFrame) -> DataFrame:
    return report.filter(F.col("entity_type") == "school")


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


# ---------------------------------------------------------------- the three questions


def schools_with_rate(
    report: DataFrame,
    breakdown: str = "Hispanic",
    schools_only: bool = False,
    year: int | None = None,
) -> DataFrame:
    """Number of schools with a rate for one student group, as one row ``num_schools``.

    By default schools are counted by distinct ``school_name`` over every row,
    roll-up markers included (the original question).  With ``schools_only``
    only school rows count and schools are told apart by ``state_id``.
    """
    rows = report.filter((F.col("breakdown") == breakdown) & F.col("value").isNotNull())
    if year is not None:
        rows = rows.filter(F.col("year") == year)
    if schools_only:
        return _schools(rows).agg(F.count_distinct("state_id").cast("bigint").alias("num_schools"))
    return rows.agg(F.count_distinct("school_name").cast("bigint").alias("num_schools"))


def extreme_rates(report: DataFrame, breakdown: str = "Asian") -> DataFrame:
    """Lowest and highest rate for a student group and the school name holding each.

    Ties go to the first name in code-point order, NULL names last.  One row,
    or none when the group has no rate.
    """
    rows = report.filter((F.col("breakdown") == breakdown) & F.col("value").isNotNull())
    name_key = [F.col("school_name").isNull().alias("name_missing"), F.col("school_name")]
    picked = rows.agg(
        F.min(F.struct(F.col("value"), *name_key)).alias("lo"),
        F.min(F.struct((-F.col("value")).alias("neg"), *name_key)).alias("hi"),
    )
    return picked.filter(F.col("lo").isNotNull()).select(
        F.col("lo.school_name").alias("min_school"),
        F.col("lo.value").alias("min_rate"),
        F.col("hi.school_name").alias("max_school"),
        (-F.col("hi.neg")).alias("max_rate"),
    )


def coverage_by_year(report: DataFrame, year: int = 2021, base: int = 365) -> DataFrame:
    """Rows and mean rate per entity type, this year against last, and rows / ``base``."""
    last, cur = year - 1, year
    y = F.col("year")
    return (
        report.filter(y.isin(last, cur))
        .groupBy("entity_type")
        .agg(
            F.count_if(y == last).cast("bigint").alias("last_year_count"),
            F.count_if(y == cur).cast("bigint").alias("current_year_count"),
            F.avg(F.when(y == cur, F.col("value"))).alias("current_year_avg"),
            F.avg(F.when(y == last, F.col("value"))).alias("last_year_avg"),
        )
        .withColumns(
            {
                "last_year_coverage": F.col("last_year_count").cast("double") / F.lit(float(base)),
                "current_year_coverage": F.col("current_year_count").cast("double")
                / F.lit(float(base)),
            }
        )
    )


# The first question, as SQL text over the report table ``mytable``.
FIRST_QUESTION_SQL = """
            SELECT COUNT(DISTINCT school_name) AS "num_schools"
            FROM mytable
            WHERE breakdown = 'Hispanic' AND value IS NOT NULL
            """


def report_sql_view(
    spark: SparkSession, report_path: str, sql: str = FIRST_QUESTION_SQL, fmt: str = "parquet"
) -> DataFrame:
    """Register a written report as SQL table ``mytable`` and run a question's SQL text unchanged.

    The table is registered in an isolated child session, so the view and
    the standard-SQL reading of double-quoted names stay out of the caller's
    session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    read_report(session, report_path, fmt).createOrReplaceTempView("mytable")
    return session.sql(sql)


# ---------------------------------------------------------------- sentences


def schools_with_rate_sentence(counts: DataFrame, breakdown: str = "Hispanic") -> DataFrame:
    """'There are N schools with college-going rates for <group> students.'"""
    return counts.select(
        F.concat(
            F.lit("There are "),
            F.col("num_schools").cast("string"),
            F.lit(f" schools with college-going rates for {breakdown} students."),
        ).alias("sentence")
    )


def extreme_rates_sentences(extremes: DataFrame, breakdown: str = "Asian") -> DataFrame:
    """Two rows, kind 'min' and 'max', each the sentence naming the school and its rate."""

    def sentence(word: str, school: str, rate: str) -> Column:
        return F.concat(
            F.lit(f"The school with the {word} college-going rate for {breakdown} students is "),
            _text(F.col(school)),
            F.lit(" with a rate of "),
            two_decimals(F.col(rate)),
            F.lit("%."),
        )

    return extremes.select(
        F.explode(
            F.array(
                F.struct(F.lit("min").alias("kind"), sentence("minimum", "min_school", "min_rate").alias("sentence")),
                F.struct(F.lit("max").alias("kind"), sentence("maximum", "max_school", "max_rate").alias("sentence")),
            )
        ).alias("s")
    ).select("s.kind", "s.sentence")


def coverage_sentences(coverage: DataFrame) -> DataFrame:
    """One sentence per entity type comparing coverage and mean rate with last year."""

    def pct(c: str) -> Column:
        return F.concat(two_decimals(F.col(c) * F.lit(100.0)), F.lit("%"))

    def avg(c: str) -> Column:
        return F.coalesce(two_decimals(F.col(c)), F.lit("n/a"))

    return coverage.select(
        "entity_type",
        F.concat(
            F.lit("For entity type "),
            _text(F.col("entity_type")),
            F.lit(", data coverage for last year is "),
            pct("last_year_coverage"),
            F.lit(" with an average value of "),
            avg("last_year_avg"),
            F.lit(", and data coverage for current year is "),
            pct("current_year_coverage"),
            F.lit(" with an average value of "),
            avg("current_year_avg"),
            F.lit("."),
        ).alias("sentence"),
    )


# ---------------------------------------------------------------- per-name and per-group extremes


def rate_range_by_school(report: DataFrame) -> DataFrame:
    """Lowest and highest rate per year, student group and exact school name, with its entity count."""
    return (
        report.filter(F.col("school_name").isNotNull())
        .groupBy("year", "breakdown", "school_name")
        .agg(
            F.min("value").alias("min_rate"),
            F.max("value").alias("max_rate"),
            F.count_distinct("state_id").cast("bigint").alias("entities"),
        )
    )


def conflicting_school_names(report: DataFrame) -> DataFrame:
    """School names that two or more school entities carry in the same year, with their codes."""
    pairs = (
        _schools(report)
        .filter(F.col("school_name").isNotNull())
        .select("year", "school_name", "state_id")
        .distinct()
    )
    return (
        pairs.groupBy("year", "school_name")
        .agg(
            F.count("*").cast("bigint").alias("entities"),
            F.array_sort(F.collect_list("state_id")).alias("state_ids"),
        )
        .filter(F.col("entities") >= 2)
    )


def rate_extremes_by_breakdown(report: DataFrame) -> DataFrame:
    """Per year and student group: lowest and highest school rate and the lowest state_id holding each."""
    return (
        _schools(report)
        .groupBy("year", "breakdown")
        .agg(
            F.min(F.struct("value", "state_id")).alias("lo"),
            F.min(F.struct((-F.col("value")).alias("neg"), "state_id")).alias("hi"),
            F.count("*").cast("bigint").alias("schools"),
        )
        .select(
            "year",
            "breakdown",
            F.col("lo.state_id").alias("min_state_id"),
            F.col("lo.value").alias("min_rate"),
            F.col("hi.state_id").alias("max_state_id"),
            (-F.col("hi.neg")).alias("max_rate"),
            "schools",
        )
    )


# ---------------------------------------------------------------- change, gaps and roll-ups


def rate_change_by_entity(report: DataFrame, year: int = 2021) -> DataFrame:
    """Rate in year-1 and year per entity and group, and the change in percentage points.

    One grouped pass over both years instead of a self-join.
    """
    y = F.col("year")
    return (
        report.filter(y.isin(year - 1, year))
        .groupBy("entity_type", "state_id", "breakdown")
        .agg(
            F.max(F.when(y == year - 1, F.col("value"))).alias("rate_last"),
            F.max(F.when(y == year, F.col("value"))).alias("rate_current"),
        )
        .filter(F.col("rate_last").isNotNull() & F.col("rate_current").isNotNull())
        .withColumn("change", F.col("rate_current") - F.col("rate_last"))
    )


def rate_gaps_by_group(report: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Each group's rate minus the same entity's All Students rate, per year.

    The window partition is one entity in one year (at most one row per
    student group), so no partition grows with the data.
    """
    entity = Window.partitionBy("year", "entity_type", "state_id")
    return (
        report.withColumn(
            "all_students_rate",
            F.max(F.when(F.col("breakdown") == spec.all_students, F.col("value"))).over(entity),
        )
        .filter((F.col("breakdown") != spec.all_students) & F.col("all_students_rate").isNotNull())
        .select(
            "year",
            "entity_type",
            "state_id",
            "breakdown",
            F.col("value").alias("group_rate"),
            "all_students_rate",
            (F.col("value") - F.col("all_students_rate")).alias("gap"),
        )
    )


def _pooled(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").cast("bigint").alias(count_name),
            F.sum("value_numerator").cast("bigint").alias("numerator_sum"),
            F.sum("value_denominator").cast("bigint").alias("denominator_sum"),
            F.avg("value").alias("mean_rate"),
        )
        .withColumn("pooled_rate", percent_rate("numerator_sum", "denominator_sum"))
    )


def state_summary_by_breakdown(report: DataFrame) -> DataFrame:
    """Statewide figures per year and group built from school rows: pooled and mean rate, school count."""
    return _pooled(_schools(report), ["year", "breakdown"], "schools").select(
        "year", "breakdown", "schools", "numerator_sum", "denominator_sum", "pooled_rate", "mean_rate"
    )


def district_summary_from_schools(report: DataFrame) -> DataFrame:
    """School rows rolled up to their district, beside the district's own reported rate."""
    rolled = _pooled(
        _schools(report).withColumn("district_code", F.substring("state_id", 1, 4)),
        ["year", "district_code", "breakdown"],
        "schools",
    )
    reported = report.filter(F.col("entity_type") == "district").select(
        "year",
        F.col("state_id").alias("district_code"),
        "breakdown",
        F.col("value").alias("reported_rate"),
    )
    return rolled.join(reported, ["year", "district_code", "breakdown"], "left").select(
        "year",
        "district_code",
        "breakdown",
        "schools",
        "numerator_sum",
        "denominator_sum",
        "pooled_rate",
        "reported_rate",
    )


def multi_year_rate(report: DataFrame, year: int = 2022) -> DataFrame:
    """Three-year pooled rate per entity and group over years year-2 .. year."""
    return (
        report.filter(F.col("year").between(year - 2, year))
        .groupBy("entity_type", "state_id", "breakdown")
        .agg(
            F.count_distinct("year").cast("int").alias("years_used"),
            F.sum("value_numerator").cast("bigint").alias("numerator_sum"),
            F.sum("value_denominator").cast("bigint").alias("denominator_sum"),
        )
        .withColumn("pooled_rate", percent_rate("numerator_sum", "denominator_sum"))
    )


def breakdown_coverage(report: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Entities with a rate per group against entities with an All Students rate, per year and type.

    The base side has one row per year and entity type, a size fixed by the
    domain, so it is broadcast.
    """
    per_group = report.groupBy("year", "entity_type", "breakdown").agg(
        F.count_distinct("state_id").cast("bigint").alias("entities")
    )
    base = (
        report.filter(F.col("breakdown") == spec.all_students)
        .groupBy("year", "entity_type")
        .agg(F.count_distinct("state_id").cast("bigint").alias("base_entities"))
    )
    return (
        per_group.join(F.broadcast(base), ["year", "entity_type"], "left")
        .withColumn("base_entities", F.coalesce("base_entities", F.lit(0).cast("bigint")))
        .withColumn(
            "covered_share",
            F.when(
                F.col("base_entities") > 0,
                F.col("entities").cast("double") / F.col("base_entities").cast("double"),
            ),
        )
    )


def entity_coverage_change(report: DataFrame, year: int = 2021) -> DataFrame:
    """Entities with report rows in exactly one of year-1 and year: 'lost' or 'gained'."""
    y = F.col("year")
    return (
        report.filter(y.isin(year - 1, year))
        .groupBy("entity_type", "state_id")
        .agg(
            F.count_if(y == year - 1).cast("bigint").alias("breakdowns_last"),
            F.count_if(y == year).cast("bigint").alias("breakdowns_current"),
        )
        .filter((F.col("breakdowns_last") == 0) != (F.col("breakdowns_current") == 0))
        .select(
            "entity_type",
            "state_id",
            F.when(F.col("breakdowns_current") == 0, F.lit("lost")).otherwise(F.lit("gained")).alias("change"),
            "breakdowns_last",
            "breakdowns_current",
        )
    )


def entity_history(report: DataFrame) -> DataFrame:
    """First and last report year per entity, years present, and the missing years in between."""
    per_entity = report.groupBy("entity_type", "state_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.collect_set("year").alias("years"),
    )
    span = F.sequence(F.col("first_year").cast("bigint"), F.col("last_year").cast("bigint"))
    return per_entity.select(
        "entity_type",
        "state_id",
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        F.size("years").cast("bigint").alias("years_present"),
        F.array_sort(
            F.array_except(span, F.transform("years", lambda v: v.cast("bigint")))
        ).alias("missing_years"),
    )


def rates_above_100(report: DataFrame) -> DataFrame:
    """Report rows whose rate exceeds 100 percent, with numerator minus denominator."""
    return report.filter(F.col("value") > 100).select(
        "year",
        "entity_type",
        "state_id",
        "breakdown",
        "value_numerator",
        "value_denominator",
        "value",
        (F.col("value_numerator") - F.col("value_denominator")).alias("excess"),
    )


def rate_confidence_intervals(report: DataFrame, z: float = 1.96) -> DataFrame:
    """Wilson score interval of each rate, in percent, so small groups show their uncertainty.

    The interval treats enrollees as successes out of completers; a rate
    above 100 (more enrollees than completers) has no interval.
    """
    n = F.col("value_denominator").cast("double")
    p = F.col("value_numerator").cast("double") / n
    z2 = F.lit(z * z)
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    valid = (F.col("value_numerator") <= F.col("value_denominator")) & (n > 0)
    return report.select(
        "year",
        "entity_type",
        "state_id",
        "breakdown",
        "value_numerator",
        "value_denominator",
        "value",
        F.when(valid, (centre - half) * 100.0).alias("lower"),
        F.when(valid, (centre + half) * 100.0).alias("upper"),
    )


def small_cell_rates(report: DataFrame, min_students: int = 10) -> DataFrame:
    """Report rows whose denominator is below a publication minimum, per year, entity type and group.

    rows counts the group's report rows, small_rows those with fewer than
    ``min_students`` completers, small_share their fraction.
    """
    small = F.col("value_denominator") < F.lit(min_students)
    return (
        report.groupBy("year", "entity_type", "breakdown")
        .agg(
            F.count("*").cast("bigint").alias("rows"),
            F.count_if(small).cast("bigint").alias("small_rows"),
        )
        .withColumn("small_share", F.col("small_rows").cast("double") / F.col("rows").cast("double"))
    )


def rate_trend_by_entity(report: DataFrame, min_years: int = 3, decline: float = -1.0) -> DataFrame:
    """Least-squares slope of each entity and group's rate over the report years (points per year).

    ``regr_slope`` is a built-in, partially aggregated regression (running
    co-moments, numerically stable), so no group is ever collected.  Keys
    with fewer than ``min_years`` years are absent; ``declining`` marks
    slopes at or below ``decline`` points a year.
    """
    fits = report.groupBy("entity_type", "state_id", "breakdown").agg(
        F.count("*").cast("bigint").alias("years"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.regr_slope(F.col("value"), F.col("year").cast("double")).alias("slope"),
    )
    return fits.filter(F.col("years") >= min_years).withColumn(
        "declining", F.coalesce(F.col("slope") <= F.lit(decline), F.lit(False))
    )


def equity_gap_summary(report: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Per district and year: the widest gap between a student group's rate and All Students.

    Uses the district's own rows; the group with the lowest and the highest
    rate relative to All Students are named (ties to the first label in
    code-point order).
    """
    gaps = rate_gaps_by_group(report.filter(F.col("entity_type") == "district"), spec)
    picked = gaps.groupBy("year", "state_id").agg(
        F.min(F.struct("gap", "breakdown")).alias("lo"),
        F.min(F.struct((-F.col("gap")).alias("neg"), "breakdown")).alias("hi"),
        F.first("all_students_rate").alias("all_students_rate"),
    )
    return picked.select(
        "year",
        F.col("state_id").alias("district_code"),
        "all_students_rate",
        F.col("lo.breakdown").alias("lowest_group"),
        F.col("lo.gap").alias("lowest_gap"),
        F.col("hi.breakdown").alias("highest_group"),
        (-F.col("hi.neg")).alias("highest_gap"),
        ((-F.col("hi.neg")) - F.col("lo.gap")).alias("spread"),
    )


def rate_volatility_screen(report: DataFrame, min_change: float = 20.0, min_students: int = 20) -> DataFrame:
    """Rates that moved by at least ``min_change`` points from the year before while resting on fewer
    than ``min_students`` completers in either year: swings too noisy to show on a dashboard.

    The previous year comes from a window over one entity and group's years
    (a handful of rows), and must be exactly one year earlier.
    """
    by_key = Window.partitionBy("entity_type", "state_id", "breakdown").orderBy("year")
    paired = report.select(
        "year", "entity_type", "state_id", "breakdown", "value", "value_denominator",
        F.lag("year").over(by_key).alias("previous_year"),
        F.lag("value").over(by_key).alias("rate_last"),
        F.lag("value_denominator").over(by_key).alias("denominator_last"),
    )
    swing = F.col("value") - F.col("rate_last")
    return paired.filter(
        (F.col("previous_year") == F.col("year") - 1)
        & (F.abs(swing) >= F.lit(min_change))
        & (F.least("denominator_last", "value_denominator") < F.lit(min_students))
    ).select(
        "year", "entity_type", "state_id", "breakdown", "rate_last",
        F.col("value").alias("rate_current"), swing.alias("change"),
        "denominator_last", F.col("value_denominator").alias("denominator_current"),
    )


# ---------------------------------------------------------------- distributions and ranks


def rate_distribution_histogram(report: DataFrame) -> DataFrame:
    """School rates in ten-point bins per year and group; 100 and above share the top bin."""
    v = F.col("value")
    bin_start = F.when(v >= 100, F.lit(100)).otherwise((F.floor(v / 10) * 10).cast("int"))
    return (
        _schools(report)
        .groupBy("year", "breakdown", bin_start.cast("int").alias("bin_start"))
        .agg(F.count("*").cast("bigint").alias("schools"))
    )


def top_districts_by_enrolled(report: DataFrame, n: int = 10, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """The ``n`` districts with the most first-fall enrollees per year (All Students)."""
    order = Window.partitionBy("year").orderBy(F.col("value_numerator").desc(), F.col("state_id").asc())
    return (
        report.filter((F.col("entity_type") == "district") & (F.col("breakdown") == spec.all_students))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(
            "year",
            F.col("rank").cast("int").alias("rank"),
            "state_id",
            "value_numerator",
            "value_denominator",
            "value",
        )
    )


def school_rank_within_district(report: DataFrame) -> DataFrame:
    """Each school's rate rank among its district's schools per year and group (ties share a rank)."""
    group = Window.partitionBy("year", "breakdown", "district")
    return (
        _schools(report)
        .withColumn("district", F.substring("state_id", 1, 4))
        .withColumns(
            {
                "rank": F.rank().over(group.orderBy(F.col("value").desc())).cast("int"),
                "schools_in_group": F.count("*").over(group).cast("bigint"),
            }
        )
        .select("year", "breakdown", "state_id", "value", "rank", "schools_in_group")
    )


def rate_outliers(report: DataFrame, k: float = 1.5, min_group: int = 4) -> DataFrame:
    """School rates outside the interquartile fences of their year and student group.

    Quartiles are exact, interpolated at position (n - 1) x p; the exact
    percentile aggregate keeps one count per distinct rate, so its state is
    bounded by the distinct rates of a group, not by its rows.
    """
    schools = _schools(report)
    fences = (
        schools.groupBy("year", "breakdown")
        .agg(
            F.count("*").alias("n"),
            F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        )
        .filter(F.col("n") >= min_group)
        .select(
            "year",
            "breakdown",
            (F.col("q")[0] - F.lit(k) * (F.col("q")[1] - F.col("q")[0])).alias("lower_fence"),
            (F.col("q")[1] + F.lit(k) * (F.col("q")[1] - F.col("q")[0])).alias("upper_fence"),
        )
    )
    return (
        schools.join(fences, ["year", "breakdown"], "inner")
        .filter((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
        .select("year", "breakdown", "state_id", "value", "lower_fence", "upper_fence")
    )


def approx_schools_with_rate(report: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct schools with a rate per year and group, from mergeable HLL sketches."""
    return (
        _schools(report)
        .groupBy("year", "breakdown")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("state_id", lg_config_k)).cast("double").alias("schools_estimate"))
    )


def rate_percentiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of school rates per year and group."""
    return (
        _schools(report)
        .groupBy("year", "breakdown")
        .agg(
            F.count("*").cast("bigint").alias("schools"),
            F.percentile_approx("value", [0.25, 0.5, 0.75, 0.9], accuracy).alias("p"),
        )
        .select(
            "year",
            "breakdown",
            "schools",
            F.col("p")[0].alias("p25"),
            F.col("p")[1].alias("p50"),
            F.col("p")[2].alias("p75"),
            F.col("p")[3].alias("p90"),
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states the result of the function of the same name over the
# raw tables: R is the per-entity report, RR the original one-year report.

R = f"({RATE_REPORT_BY_ENTITY_SQL})"
RR = f"({RATE_REPORT_SQL})"

SCHOOLS_WITH_RATE_SQL = f"""
SELECT COUNT(DISTINCT school_name)::BIGINT AS num_schools FROM {RR} r
WHERE breakdown = 'Hispanic' AND value IS NOT NULL"""

REPORT_SQL_VIEW_SQL = SCHOOLS_WITH_RATE_SQL

SCHOOLS_WITH_RATE_SENTENCE_SQL = f"""
SELECT 'There are ' || num_schools::VARCHAR || ' schools with college-going rates for Hispanic students.'
       AS sentence FROM ({SCHOOLS_WITH_RATE_SQL}) q"""

EXTREME_RATES_SQL = f"""
WITH r AS (SELECT school_name, value FROM {RR} x WHERE breakdown = 'Asian' AND value IS NOT NULL),
lo AS (SELECT school_name, value FROM r ORDER BY value, school_name NULLS LAST LIMIT 1),
hi AS (SELECT school_name, value FROM r ORDER BY value DESC, school_name NULLS LAST LIMIT 1)
SELECT lo.school_name AS min_school, lo.value AS min_rate, hi.school_name AS max_school,
       hi.value AS max_rate FROM lo, hi"""

EXTREME_RATES_SENTENCES_SQL = f"""
WITH x AS ({EXTREME_RATES_SQL})
SELECT 'min' AS kind, 'The school with the minimum college-going rate for Asian students is '
       || coalesce(min_school, 'None') || ' with a rate of ' || printf('%.2f', min_rate) || '%.' AS sentence FROM x
UNION ALL
SELECT 'max', 'The school with the maximum college-going rate for Asian students is '
       || coalesce(max_school, 'None') || ' with a rate of ' || printf('%.2f', max_rate) || '%.' FROM x"""


def coverage_by_year_sql(year: int = 2021, table: str = R, count_expr: str = "*") -> str:
    last = year - 1
    return f"""
SELECT entity_type,
       count({count_expr}) FILTER (WHERE year = {last})::BIGINT AS last_year_count,
       count({count_expr}) FILTER (WHERE year = {year})::BIGINT AS current_year_count,
       avg(value) FILTER (WHERE year = {year}) AS current_year_avg,
       avg(value) FILTER (WHERE year = {last}) AS last_year_avg,
       (count({count_expr}) FILTER (WHERE year = {last}))::DOUBLE / 365.0 AS last_year_coverage,
       (count({count_expr}) FILTER (WHERE year = {year}))::DOUBLE / 365.0 AS current_year_coverage
FROM {table} r WHERE year IN ({last}, {year}) GROUP BY entity_type"""


COVERAGE_BY_YEAR_SQL = coverage_by_year_sql()

COVERAGE_SENTENCES_SQL = f"""
SELECT entity_type, 'For entity type ' || entity_type || ', data coverage for last year is '
  || printf('%.2f', last_year_coverage * 100.0) || '% with an average value of '
  || coalesce(printf('%.2f', last_year_avg), 'n/a') || ', and data coverage for current year is '
  || printf('%.2f', current_year_coverage * 100.0) || '% with an average value of '
  || coalesce(printf('%.2f', current_year_avg), 'n/a') || '.' AS sentence
FROM ({COVERAGE_BY_YEAR_SQL}) c"""

RATE_RANGE_BY_SCHOOL_SQL = f"""
SELECT year, breakdown, school_name, min(value) AS min_rate, max(value) AS max_rate,
       count(DISTINCT state_id)::BIGINT AS entities
FROM {R} r WHERE school_name IS NOT NULL GROUP BY year, breakdown, school_name"""

CONFLICTING_SCHOOL_NAMES_SQL = f"""
SELECT year, school_name, count(DISTINCT state_id)::BIGINT AS entities,
       list_sort(list(DISTINCT state_id)) AS state_ids
FROM {R} r WHERE entity_type = 'school' AND school_name IS NOT NULL
GROUP BY year, school_name HAVING count(DISTINCT state_id) >= 2"""

RATE_EXTREMES_BY_BREAKDOWN_SQL = f"""
WITH s AS (
  SELECT *, min(value) OVER w AS mn, max(value) OVER w AS mx FROM {R} r
  WHERE entity_type = 'school' WINDOW w AS (PARTITION BY year, breakdown))
SELECT year, breakdown, min(state_id) FILTER (WHERE value = mn) AS min_state_id, min(mn) AS min_rate,
       min(state_id) FILTER (WHERE value = mx) AS max_state_id, max(mx) AS max_rate,
       count(*)::BIGINT AS schools
FROM s GROUP BY year, breakdown"""


def rate_change_by_entity_sql(year: int = 2021) -> str:
    return f"""
WITH r AS {R}
SELECT a.entity_type, a.state_id, a.breakdown, a.value AS rate_last, b.value AS rate_current,
       b.value - a.value AS change
FROM r a JOIN r b ON a.entity_type = b.entity_type AND a.state_id = b.state_id AND a.breakdown = b.breakdown
WHERE a.year = {year - 1} AND b.year = {year}"""


RATE_CHANGE_BY_ENTITY_SQL = rate_change_by_entity_sql()

RATE_GAPS_BY_GROUP_SQL = f"""
WITH r AS {R}
SELECT g.year, g.entity_type, g.state_id, g.breakdown, g.value AS group_rate,
       a.value AS all_students_rate, g.value - a.value AS gap
FROM r g JOIN r a ON g.year = a.year AND g.entity_type = a.entity_type AND g.state_id = a.state_id
WHERE a.breakdown = 'All Students' AND g.breakdown <> 'All Students'"""

STATE_SUMMARY_BY_BREAKDOWN_SQL = f"""
SELECT year, breakdown, count(*)::BIGINT AS schools, sum(value_numerator)::BIGINT AS numerator_sum,
       sum(value_denominator)::BIGINT AS denominator_sum,
       sum(value_numerator)::DOUBLE / nullif(sum(value_denominator), 0)::DOUBLE * 100 AS pooled_rate,
       avg(value) AS mean_rate
FROM {R} r WHERE entity_type = 'school' GROUP BY year, breakdown"""

DISTRICT_SUMMARY_FROM_SCHOOLS_SQL = f"""
WITH r AS {R},
s AS (
  SELECT year, substr(state_id, 1, 4) AS district_code, breakdown, count(*)::BIGINT AS schools,
         sum(value_numerator)::BIGINT AS numerator_sum, sum(value_denominator)::BIGINT AS denominator_sum
  FROM r WHERE entity_type = 'school' GROUP BY ALL)
SELECT s.year, s.district_code, s.breakdown, s.schools, s.numerator_sum, s.denominator_sum,
       s.numerator_sum::DOUBLE / nullif(s.denominator_sum, 0)::DOUBLE * 100 AS pooled_rate,
       d.value AS reported_rate
FROM s LEFT JOIN r d ON d.entity_type = 'district' AND d.year = s.year AND d.state_id = s.district_code
 AND d.breakdown = s.breakdown"""


def _mix_sql(table: str, where: str, column: str, alias: str) -> str:
    return f"""
WITH k AS (SELECT * FROM ({tagged_sql(table)}) t WHERE GROUP_BY_VALUE IN ({REPORTED_BREAKDOWNS_SQL}) {where}),
g AS (SELECT year, etype AS entity_type, sid AS state_id, GROUP_BY_VALUE AS breakdown,
             {column} AS {alias}, sum(cnt) AS students FROM k GROUP BY ALL)
SELECT year, entity_type, state_id, breakdown, {alias}, students::BIGINT AS students,
       CASE WHEN sum(students) OVER w <> 0 THEN students::DOUBLE / (sum(students) OVER w)::DOUBLE END AS share
FROM g WINDOW w AS (PARTITION BY year, entity_type, state_id, breakdown)"""


COMPLETION_STATUS_MIX_SQL = _mix_sql(
    "hs_completion",
    "AND TIMEFRAME = '4-Year rate' AND COHORT = CAST(year AS VARCHAR)",
    "COMPLETION_STATUS",
    "completion_status",
)
ENROLLMENT_TIMING_MIX_SQL = _mix_sql(
    "postsecondary_enrollment", "", "INITIAL_ENROLLMENT", "initial_enrollment"
)

RATE_DISTRIBUTION_HISTOGRAM_SQL = f"""
SELECT year, breakdown,
       CASE WHEN value >= 100 THEN 100 ELSE (floor(value / 10) * 10)::INTEGER END AS bin_start,
       count(*)::BIGINT AS schools
FROM {R} r WHERE entity_type = 'school' GROUP BY ALL"""

TOP_DISTRICTS_BY_ENROLLED_SQL = f"""
SELECT year, rank::INTEGER AS rank, state_id, value_numerator, value_denominator, value FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY value_numerator DESC, state_id) AS rank
  FROM {R} r WHERE entity_type = 'district' AND breakdown = 'All Students') q WHERE rank <= 10"""

SCHOOL_RANK_WITHIN_DISTRICT_SQL = f"""
SELECT year, breakdown, state_id, value,
       (rank() OVER (PARTITION BY year, breakdown, substr(state_id, 1, 4) ORDER BY value DESC))::INTEGER AS rank,
       (count(*) OVER (PARTITION BY year, breakdown, substr(state_id, 1, 4)))::BIGINT AS schools_in_group
FROM {R} r WHERE entity_type = 'school'"""

RATE_OUTLIERS_SQL = f"""
WITH s AS (SELECT * FROM {R} r WHERE entity_type = 'school'),
f AS (
  SELECT year, breakdown, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM s GROUP BY year, breakdown HAVING count(*) >= 4)
SELECT s.year, s.breakdown, s.state_id, s.value, f.q1 - 1.5 * (f.q3 - f.q1) AS lower_fence,
       f.q3 + 1.5 * (f.q3 - f.q1) AS upper_fence
FROM s JOIN f ON s.year = f.year AND s.breakdown = f.breakdown
WHERE s.value < f.q1 - 1.5 * (f.q3 - f.q1) OR s.value > f.q3 + 1.5 * (f.q3 - f.q1)"""


def multi_year_rate_sql(year: int = 2022) -> str:
    return f"""
SELECT entity_type, state_id, breakdown, count(DISTINCT year)::INTEGER AS years_used,
       sum(value_numerator)::BIGINT AS numerator_sum, sum(value_denominator)::BIGINT AS denominator_sum,
       sum(value_numerator)::DOUBLE / nullif(sum(value_denominator), 0)::DOUBLE * 100 AS pooled_rate
FROM {R} r WHERE year BETWEEN {year - 2} AND {year} GROUP BY ALL"""


MULTI_YEAR_RATE_SQL = multi_year_rate_sql()

BREAKDOWN_COVERAGE_SQL = f"""
WITH r AS {R},
g AS (SELECT year, entity_type, breakdown, count(DISTINCT state_id)::BIGINT AS entities FROM r GROUP BY ALL),
b AS (SELECT year, entity_type, count(DISTINCT state_id)::BIGINT AS base_entities FROM r
      WHERE breakdown = 'All Students' GROUP BY ALL)
SELECT g.year, g.entity_type, g.breakdown, g.entities, coalesce(b.base_entities, 0)::BIGINT AS base_entities,
       CASE WHEN b.base_entities > 0 THEN g.entities::DOUBLE / b.base_entities::DOUBLE END AS covered_share
FROM g LEFT JOIN b ON g.year = b.year AND g.entity_type = b.entity_type"""


def entity_coverage_change_sql(year: int = 2021) -> str:
    return f"""
SELECT entity_type, state_id,
       CASE WHEN count(*) FILTER (WHERE year = {year}) = 0 THEN 'lost' ELSE 'gained' END AS change,
       count(*) FILTER (WHERE year = {year - 1})::BIGINT AS breakdowns_last,
       count(*) FILTER (WHERE year = {year})::BIGINT AS breakdowns_current
FROM {R} r WHERE year IN ({year - 1}, {year}) GROUP BY entity_type, state_id
HAVING (count(*) FILTER (WHERE year = {year - 1}) = 0) <> (count(*) FILTER (WHERE year = {year}) = 0)"""


ENTITY_COVERAGE_CHANGE_SQL = entity_coverage_change_sql()

ENTITY_HISTORY_SQL = f"""
SELECT entity_type, state_id, min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year,
       count(DISTINCT year)::BIGINT AS years_present,
       list_sort(list_filter(generate_series(min(year)::BIGINT, max(year)::BIGINT),
                             lambda x: NOT list_contains(list(year::BIGINT), x))) AS missing_years
FROM {R} r GROUP BY entity_type, state_id"""

RATES_ABOVE_100_SQL = f"""
SELECT year, entity_type, state_id, breakdown, value_numerator, value_denominator, value,
       value_numerator - value_denominator AS excess
FROM {R} r WHERE value > 100"""

RATE_CONFIDENCE_INTERVALS_SQL = f"""
WITH r AS (
  SELECT *, value_numerator::DOUBLE / value_denominator::DOUBLE AS p, value_denominator::DOUBLE AS n
  FROM {R} x)
SELECT year, entity_type, state_id, breakdown, value_numerator, value_denominator, value,
       CASE WHEN value_numerator <= value_denominator AND n > 0 THEN
         ((p + 3.8415999999999997 / (2 * n)) / (1 + 3.8415999999999997 / n)
          - 1.96 * sqrt(p * (1 - p) / n + 3.8415999999999997 / (4 * n * n)) / (1 + 3.8415999999999997 / n)) * 100.0
       END AS lower,
       CASE WHEN value_numerator <= value_denominator AND n > 0 THEN
         ((p + 3.8415999999999997 / (2 * n)) / (1 + 3.8415999999999997 / n)
          + 1.96 * sqrt(p * (1 - p) / n + 3.8415999999999997 / (4 * n * n)) / (1 + 3.8415999999999997 / n)) * 100.0
       END AS upper
FROM r"""

SMALL_CELL_RATES_SQL = f"""
SELECT year, entity_type, breakdown, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE value_denominator < 10)::BIGINT AS small_rows,
       (count(*) FILTER (WHERE value_denominator < 10))::DOUBLE / count(*)::DOUBLE AS small_share
FROM {R} r GROUP BY ALL"""

RATE_TREND_BY_ENTITY_SQL = f"""
SELECT entity_type, state_id, breakdown, count(*)::BIGINT AS years, min(year)::INTEGER AS first_year,
       max(year)::INTEGER AS last_year, regr_slope(value, year::DOUBLE) AS slope,
       coalesce(regr_slope(value, year::DOUBLE) <= -1.0, false) AS declining
FROM {R} r GROUP BY entity_type, state_id, breakdown HAVING count(*) >= 3"""

EQUITY_GAP_SUMMARY_SQL = f"""
WITH g AS ({RATE_GAPS_BY_GROUP_SQL}),
d AS (SELECT * FROM g WHERE entity_type = 'district'),
lo AS (SELECT *, row_number() OVER (PARTITION BY year, state_id ORDER BY gap, breakdown) AS rn FROM d),
hi AS (SELECT *, row_number() OVER (PARTITION BY year, state_id ORDER BY gap DESC, breakdown) AS rn FROM d)
SELECT lo.year, lo.state_id AS district_code, lo.all_students_rate, lo.breakdown AS lowest_group,
       lo.gap AS lowest_gap, hi.breakdown AS highest_group, hi.gap AS highest_gap, hi.gap - lo.gap AS spread
FROM lo JOIN hi ON lo.year = hi.year AND lo.state_id = hi.state_id WHERE lo.rn = 1 AND hi.rn = 1"""

RATE_VOLATILITY_SCREEN_SQL = f"""
WITH r AS {R}
SELECT b.year, b.entity_type, b.state_id, b.breakdown, a.value AS rate_last, b.value AS rate_current,
       b.value - a.value AS change, a.value_denominator AS denominator_last,
       b.value_denominator AS denominator_current
FROM r a JOIN r b ON a.entity_type = b.entity_type AND a.state_id = b.state_id AND a.breakdown = b.breakdown
 AND a.year = b.year - 1
WHERE abs(b.value - a.value) >= 20.0 AND least(a.value_denominator, b.value_denominator) < 20"""
