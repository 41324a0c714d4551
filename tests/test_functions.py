"""Properties of the column functions, checked on generated text against plain-Python statements."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratekit.functions.columns import digit_count, report_year, standard_code
from ratekit.functions.text import normalize_name_text, normalized_name
from ratekit.sources.raw import trim_headers

codes = st.one_of(st.none(), st.text(alphabet="0123456789 A-", max_size=7))
counts = st.one_of(st.none(), st.just("*"), st.text(alphabet="0123456789*x -", max_size=6))


def _pad(code):
    if code is None:
        return "9999"
    return code[:4] if len(code) >= 4 else code.rjust(4, "0")


def _count(text):
    if text is None or not text or not all(c in "0123456789" for c in text):
        return None
    return int(text)


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(codes, min_size=1, max_size=20))
def test_code_standard_matches_the_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = df.select(standard_code("c").alias("a")).select("a", standard_code("a").alias("b")).collect()
    assert [r.a for r in got] == [_pad(v) for v in values]
    assert all(r.a == r.b for r in got)


@SETTINGS
@given(st.lists(counts, min_size=1, max_size=20))
def test_counts_are_numbers_only_when_all_digits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert [r.n for r in df.select(digit_count("c").alias("n")).collect()] == [_count(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"[0-9]{4}-[0-9]{2}", fullmatch=True), st.text(max_size=8)),
                min_size=1, max_size=20))
def test_report_year_is_the_end_year_of_well_formed_school_years(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    expected = [
        int(v[:4]) + 1 if v is not None and len(v) == 7 and v[4] == "-" and (v[:4] + v[5:]).isdigit()
        and v.isascii() else None
        for v in values
    ]
    assert [r.y for r in df.select(report_year("c").alias("y")).collect()] == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=20))
def test_name_key_matches_its_python_form(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert [r.k for r in df.select(normalized_name("c").alias("k")).collect()] == [
        normalize_name_text(v) for v in values
    ]


def test_header_trimming_is_idempotent(spark):
    df = spark.createDataFrame([("a", "b")], "` DISTRICT_CODE ` string, `SCHOOL_CODE` string")
    once = trim_headers(df)
    assert once.columns == ["DISTRICT_CODE", "SCHOOL_CODE"] == trim_headers(once).columns
