"""The three report questions, their sentences and tie rules, on small made-up reports."""

from __future__ import annotations

from ratekit.functions.text import two_decimals
from ratekit.plans import analytics
from ratekit.spec import REPORT_DDL


def _report(spark, rows):
    full = [
        (2021, "WI", t, sid, "D", name, "x", b, n, d, v, "f") for (t, sid, name, b, n, d, v) in rows
    ]
    return spark.createDataFrame(full, REPORT_DDL)


def test_extremes_break_ties_by_name_with_nulls_last(spark):
    report = _report(
        spark,
        [
            ("school", "00010001", None, "Asian", 1, 32, 3.125),
            ("school", "00010002", "Zeta High", "Asian", 1, 32, 3.125),
            ("school", "00010003", "Alpha High", "Asian", 5, 4, 125.0),
            ("school", "00010004", "Beta High", "Asian", 5, 4, 125.0),
            ("school", "00010005", "Gamma High", "Hispanic", 1, 1, 100.0),
        ],
    )
    row = analytics.extreme_rates(report).first()
    assert (row.min_school, row.min_rate, row.max_school, row.max_rate) == ("Zeta High", 3.125, "Alpha High", 125.0)
    sentences = {r.kind: r.sentence for r in analytics.extreme_rates_sentences(analytics.extreme_rates(report)).collect()}
    assert sentences["min"] == (
        "The school with the minimum college-going rate for Asian students is Zeta High with a rate of 3.12%."
    )
    assert sentences["max"].endswith("is Alpha High with a rate of 125.00%.")
    assert analytics.extreme_rates(report, "Black").count() == 0


def test_two_decimals_round_the_stored_double_half_to_even(spark):
    df = spark.createDataFrame([(3.125,), (2.675,), (0.125,), (125.0,), (None,)], "v double")
    got = [r.t for r in df.select(two_decimals("v").alias("t")).collect()]
    assert got == ["3.12", "2.67", "0.12", "125.00", None]


def test_school_count_counts_names_and_markers(spark):
    report = _report(
        spark,
        [
            ("school", "00010001", "Central High", "Hispanic", 1, 2, 50.0),
            ("school", "00020001", "Central High", "Hispanic", 1, 2, 50.0),
            ("district", "0001", "[Districtwide]", "Hispanic", 1, 2, 50.0),
            ("school", "00010002", "North High", "Asian", 1, 2, 50.0),
        ],
    )
    assert analytics.schools_with_rate(report).first().num_schools == 2
    assert analytics.schools_with_rate(report, schools_only=True).first().num_schools == 2
    assert analytics.schools_with_rate(report, "White").first().num_schools == 0
    sentence = analytics.schools_with_rate_sentence(analytics.schools_with_rate(report)).first().sentence
    assert sentence == "There are 2 schools with college-going rates for Hispanic students."


def test_coverage_sentences_show_missing_averages_as_na(spark):
    report = _report(spark, [("school", "00010001", "A", "Asian", 1, 2, 50.0)])
    coverage = analytics.coverage_by_year(report)
    row = coverage.first()
    assert (row.last_year_count, row.current_year_count, row.last_year_avg) == (0, 1, None)
    sentence = analytics.coverage_sentences(coverage).first().sentence
    assert sentence == (
        "For entity type school, data coverage for last year is 0.00% with an average value of n/a, "
        "and data coverage for current year is 0.27% with an average value of 50.00."
    )


def test_report_sql_view_runs_the_question_text_in_its_own_session(spark, tmp_path):
    report = _report(spark, [("school", "00010001", "A", "Hispanic", 1, 2, 50.0)])
    path = str(tmp_path / "report")
    report.write.parquet(path)
    got = analytics.report_sql_view(spark, path).first()
    assert got.num_schools == 1
    assert "mytable" not in [t.name for t in spark.catalog.listTables()]


def test_outlier_fences_use_interpolated_quartiles(spark):
    values = [10.0, 20.0, 30.0, 40.0, 500.0]
    report = _report(spark, [("school", f"0001000{i}", "S", "Asian", 1, 1, v) for i, v in enumerate(values)])
    out = analytics.rate_outliers(report).collect()
    assert [(r.state_id, r.value) for r in out] == [("00010004", 500.0)]
    assert out[0].lower_fence == 20.0 - 1.5 * 20.0 and out[0].upper_fence == 40.0 + 1.5 * 20.0


def test_rank_ties_share_a_rank_and_skip_the_next(spark):
    report = _report(
        spark,
        [("school", "00010001", "A", "Asian", 1, 1, 90.0), ("school", "00010002", "B", "Asian", 1, 1, 90.0),
         ("school", "00010003", "C", "Asian", 1, 1, 80.0), ("school", "00020001", "D", "Asian", 1, 1, 10.0)],
    )
    ranks = {r.state_id: (r.rank, r.schools_in_group) for r in analytics.school_rank_within_district(report).collect()}
    assert ranks == {"00010001": (1, 3), "00010002": (1, 3), "00010003": (3, 3), "00020001": (1, 1)}


def test_histogram_puts_100_and_above_in_the_top_bin(spark):
    report = _report(
        spark,
        [("school", "1", "A", "Asian", 1, 1, 100.0), ("school", "2", "B", "Asian", 5, 4, 125.0),
         ("school", "3", "C", "Asian", 1, 1, 99.99), ("school", "4", "D", "Asian", 0, 1, 0.0)],
    )
    bins = sorted((r.bin_start, r.schools) for r in analytics.rate_distribution_histogram(report).collect())
    assert bins == [(0, 1), (90, 1), (100, 2)]


def test_entity_history_lists_missing_years(spark):
    rows = [(y, "WI", "school", "00010001", "D", "A", "x", "Asian", 1, 2, 50.0, "f") for y in (2019, 2022)]
    report = spark.createDataFrame(rows, REPORT_DDL)
    row = analytics.entity_history(report).first()
    assert (row.first_year, row.last_year, row.years_present, list(row.missing_years)) == (2019, 2022, 2, [2020, 2021])
    assert analytics.entity_coverage_change(report, 2022).first().change == "gained"


def test_trend_slope_of_an_exact_line_and_equity_gaps(spark):
    rows = [(y, "WI", "district", "0001", "D", "[Districtwide]", "x", b, 1, 2, v, "f")
            for y, b, v in [(2019, "All Students", 50.0), (2020, "All Students", 48.0), (2021, "All Students", 46.0),
                            (2021, "Asian", 60.0), (2021, "Black", 30.0), (2021, "Male", 46.0)]]
    report = spark.createDataFrame(rows, REPORT_DDL)
    trend = {r.breakdown: (r.years, r.slope, r.declining) for r in analytics.rate_trend_by_entity(report).collect()}
    assert trend == {"All Students": (3, -2.0, True)}
    gap = analytics.equity_gap_summary(report).first()
    assert (gap.lowest_group, gap.lowest_gap, gap.highest_group, gap.highest_gap, gap.spread) == (
        "Black", -16.0, "Asian", 14.0, 30.0
    )


def test_volatility_pairs_only_consecutive_years_on_small_denominators(spark):
    rows = [
        (2019, "WI", "school", "00010001", "D", "A", "x", "Asian", 5, 10, 50.0, "f"),
        (2020, "WI", "school", "00010001", "D", "A", "x", "Asian", 9, 10, 90.0, "f"),
        (2022, "WI", "school", "00010001", "D", "A", "x", "Asian", 1, 10, 10.0, "f"),
        (2019, "WI", "school", "00010002", "D", "B", "x", "Asian", 50, 100, 50.0, "f"),
        (2020, "WI", "school", "00010002", "D", "B", "x", "Asian", 90, 100, 90.0, "f"),
    ]
    got = analytics.rate_volatility_screen(spark.createDataFrame(rows, REPORT_DDL)).collect()
    assert [(r.state_id, r.year, r.change) for r in got] == [("00010001", 2020, 40.0)]
