"""Hand-checked fixture: sixteen rows per side, worked out on paper.

The rows are made up for the test.  They exercise suppressed counts, a
Second Fall row, repeated rows, same-named schools in two districts, a zero
denominator, a label outside the reported list, roll-up rows with NULL codes
and a completion header with a trailing space.
"""

from __future__ import annotations

from helpers import rounded_rows, sorted_rows

from pyspark.sql import functions as F

from ratekit.plans.report import rate_report, rate_report_by_entity
from ratekit.sources.raw import trim_headers

ENROLLMENT = [
    ("2020-21", None, None, "[Statewide]", "[Statewide]", "Hispanic", "First Fall", "300"),
    ("2020-21", "7", None, "Alder", "[Districtwide]", "Hispanic", "First Fall", "30"),
    ("2020-21", "142", None, "Birch", "[Districtwide]", "Hispanic", "First Fall", "10"),
    ("2020-21", "7", "20", "Alder", "Central High", "Hispanic", "First Fall", "5"),
    ("2020-21", "7", "20", "Alder", "Central High", "Hispanic", "First Fall", "5"),
    ("2020-21", "7", "20", "Alder", "Central High", "Hispanic", "Second Fall", "3"),
    ("2020-21", "142", "1050", "Birch", "Central High", "Hispanic", "First Fall", "2"),
    ("2020-21", "7", "40", "Alder", "North High", "Asian", "First Fall", "6"),
    ("2020-21", "142", "60", "Birch", "South High", "Asian", "First Fall", "6"),
    ("2020-21", "142", "80", "Birch", "West High", "Asian", "First Fall", "1"),
    ("2020-21", "142", "80", "Birch", "West High", "Asian", "First Fall", "*"),
    ("2020-21", "7", "90", "Alder", "East High", "Asian", "First Fall", "5"),
    ("2020-21", "7", "40", "Alder", "North High", "Hispanic", "First Fall", "*"),
    ("2020-21", "142", "60", "Birch", "South High", "Hispanic", "First Fall", "2"),
    ("2020-21", "7", "40", "Alder", "North High", "Unknown", "First Fall", "9"),
    ("2020-21", "7", "95", "Alder", "Lake High", "Asian", "First Fall", "7"),
]
ENROLLMENT_COLS = "SCHOOL_YEAR DISTRICT_CODE SCHOOL_CODE DISTRICT_NAME SCHOOL_NAME GROUP_BY_VALUE INITIAL_ENROLLMENT STUDENT_COUNT"

C = "Completed - Regular High School Diploma"
COMPLETION = [
    ("2020-21", None, None, "[Statewide]", "Hispanic", "2021", "4-Year rate", C, "800"),
    ("2020-21", "7", None, "[Districtwide]", "Hispanic", "2021", "4-Year rate", C, "40"),
    ("2020-21", "142", None, "[Districtwide]", "Hispanic", "2021", "4-Year rate", C, "40"),
    ("2020-21", "7", "20", "Central High", "Hispanic", "2021", "4-Year rate", C, "15"),
    ("2020-21", "7", "20", "Central High", "Hispanic", "2021", "4-Year rate",
     "Completed - High School Equivalency Diploma", "5"),
    ("2020-21", "7", "20", "Central High", "Hispanic", "2021", "4-Year rate", "Not Completed - Not Continuing", "4"),
    ("2020-21", "7", "20", "Central High", "Hispanic", "2021", "5-Year rate", C, "9"),
    ("2020-21", "7", "20", "Central High", "Hispanic", "2020", "4-Year rate", C, "11"),
    ("2020-21", "142", "1050", "Central High", "Hispanic", "2021", "4-Year rate", C, "10"),
    ("2020-21", "7", "40", "North High", "Asian", "2021", "4-Year rate", C, "8"),
    ("2020-21", "142", "60", "South High", "Asian", "2021", "4-Year rate", C, "8"),
    ("2020-21", "142", "80", "West High", "Asian", "2021", "4-Year rate", C, "32"),
    ("2020-21", "7", "90", "East High", "Asian", "2021", "4-Year rate",
     "Completed - Other High School Completion Credential", "4"),
    ("2020-21", "7", "40", "North High", "Hispanic", "2021", "4-Year rate", C, "12"),
    ("2020-21", "142", "60", "South High", "Hispanic", "2021", "4-Year rate", C, "0"),
    ("2020-21", "7", "40", "North High", "Unknown", "2021", "4-Year rate", C, "10"),
]
COMPLETION_COLS = [
    "SCHOOL_YEAR", "DISTRICT_CODE ", "SCHOOL_CODE", "SCHOOL_NAME", "GROUP_BY_VALUE",
    "COHORT", "TIMEFRAME", "COMPLETION_STATUS", "STUDENT_COUNT",
]


def _frames(spark):
    e = spark.createDataFrame(ENROLLMENT, ", ".join(f"{c} string" for c in ENROLLMENT_COLS.split()))
    c = spark.createDataFrame(COMPLETION, ", ".join(f"`{c}` string" for c in COMPLETION_COLS))
    return e, trim_headers(c)


def _rows(df):
    return sorted(
        tuple(r)
        for r in df.select(
            "entity_type", "state_id", "school_name", "breakdown", "value_numerator", "value_denominator", "value"
        ).collect()
    )


def test_one_year_report_pools_names_and_collapses_equal_figures(spark):
    e, c = _frames(spark)
    got = _rows(rate_report(e, c))
    assert got == sorted(
        [
            ("state", "state", "[Statewide]", "Hispanic", 300, 800, 37.5),
            ("school", "00070020", "Central High", "Hispanic", 12, 30, 40.0),
            ("school", "00070090", "East High", "Asian", 5, 4, 125.0),
            ("school", "00070040", "North High", "Asian", 6, 8, 75.0),
            ("school", "01420080", "West High", "Asian", 1, 32, 3.125),
            ("district", "0007", "[Districtwide]", "Hispanic", 40, 80, 50.0),
        ]
    )


def test_per_entity_report_has_one_rate_per_entity_and_group(spark):
    e, c = _frames(spark)
    report = rate_report_by_entity(e, c)
    assert _rows(report) == sorted(
        [
            ("state", "state", "[Statewide]", "Hispanic", 300, 800, 37.5),
            ("district", "0007", "[Districtwide]", "Hispanic", 30, 40, 75.0),
            ("district", "0142", "[Districtwide]", "Hispanic", 10, 40, 25.0),
            ("school", "00070020", "Central High", "Hispanic", 10, 20, 50.0),
            ("school", "01421050", "Central High", "Hispanic", 2, 10, 20.0),
            ("school", "00070040", "North High", "Asian", 6, 8, 75.0),
            ("school", "01420060", "South High", "Asian", 6, 8, 75.0),
            ("school", "01420080", "West High", "Asian", 1, 32, 3.125),
            ("school", "00070090", "East High", "Asian", 5, 4, 125.0),
        ]
    )
    first = report.filter(F.col("state_id") == "state").first()
    assert first.year == 2021 and first.state == "WI"
    assert first.file_name == "postsecondary_enrollment_current_2020-21.csv"
    assert report.columns == [
        "year", "state", "entity_type", "state_id", "district_name", "school_name", "data_type",
        "breakdown", "value_numerator", "value_denominator", "value", "file_name",
    ]


def test_reports_agree_when_names_and_figures_are_distinct(spark):
    e, c = _frames(spark)
    distinct_names = e.filter(~F.col("SCHOOL_NAME").isin("Central High", "South High", "[Districtwide]"))
    c2 = c.filter(~F.col("SCHOOL_NAME").isin("Central High", "South High", "[Districtwide]"))
    assert _rows(rate_report(distinct_names, c2)) == _rows(rate_report_by_entity(distinct_names, c2))


def test_per_entity_report_is_unique_on_its_key_and_survives_repartitioning(spark, sf001):
    from ratekit.sources.raw import read_completion, read_enrollment

    e, c = read_enrollment(spark, sf001), read_completion(spark, sf001)
    report = rate_report_by_entity(e, c)
    key = ["year", "entity_type", "state_id", "breakdown"]
    assert report.groupBy(*key).count().filter("count > 1").count() == 0
    again = rate_report_by_entity(e.repartition(13, "SCHOOL_NAME"), c.repartition(3))
    assert sorted_rows(report) == sorted_rows(again)


def test_jobs_read_a_published_report_like_the_computed_one(spark, sf0001, tmp_path):
    from ratekit import jobs

    path = str(tmp_path / "report")
    jobs.rate_report_by_entity(spark, sf0001, out_dir=path)
    for job in (jobs.coverage_by_year, jobs.rate_change_by_entity, jobs.rate_outliers, jobs.coverage_sentences):
        assert rounded_rows(job(spark, sf0001, report_path=path)) == rounded_rows(job(spark, sf0001)), job.__name__
