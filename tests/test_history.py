"""Versions of published rates: spans worked out by hand, and what the report said on a past day."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import completion_df, completion_row, enrollment_df, enrollment_row, sorted_rows
from pyspark.sql import functions as F

from ratekit import jobs
from ratekit.plans.history import rate_report_versions, report_on
from ratekit.plans.report import rate_report_by_entity
from ratekit.sources.raw import read_completion, read_enrollment

FIGURES = ["year", "entity_type", "state_id", "breakdown", "value_numerator", "value_denominator", "value"]


@pytest.fixture(params=["UTC", "America/Chicago"])
def time_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_spans_of_one_rate(spark, time_zone):
    at = lambda day, hour=12: dt.datetime(2022, 3, day, hour, tzinfo=dt.timezone.utc)
    enrolled = [("5", at(1)), ("*", at(2)), ("3", at(4, 1)), ("2", at(4, 23)), ("0", at(6)), ("1", at(9))]
    completed = [("20", at(2)), ("30", at(9, 0))]
    e = enrollment_df(spark, [enrollment_row(count=n, ingested_at=t) for n, t in enrolled])
    c = completion_df(spark, [completion_row(count=n, ingested_at=t) for n, t in completed])
    day = lambda n: dt.date(2022, 3, n)
    # No report before the 2nd; both changes of the 4th in one; the zero of the 6th changes nothing.
    assert [tuple(r)[4:] for r in rate_report_versions(e, c).orderBy("valid_from").collect()] == [
        (day(2), day(4), 5, 20, 25.0), (day(4), day(9), 10, 20, 50.0), (day(9), None, 11, 50, 22.0),
    ]


def test_reports_of_past_days_and_of_today(spark, sf0001):
    e, c = read_enrollment(spark, sf0001), read_completion(spark, sf0001)
    versions = jobs.rate_report_versions(spark, sf0001)
    current = versions.filter("valid_to IS NULL").select(*FIGURES)
    assert sorted_rows(current) == sorted_rows(rate_report_by_entity(e, c).select(*FIGURES))
    days = [r[0] for r in versions.select("valid_from").distinct().orderBy("valid_from").collect()]
    for day in (days[0] - dt.timedelta(1), days[0], days[len(days) // 2]):
        landed = F.col("ingested_at") < F.lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(1))
        then = rate_report_by_entity(e.filter(landed), c.filter(landed)).select(*FIGURES)
        assert sorted_rows(report_on(versions, day).select(*FIGURES)) == sorted_rows(then)
