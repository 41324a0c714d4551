"""Expected rates and drivers of change: their laws on all stored rows, and small cases by hand."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ratekit import jobs
from ratekit.plans.comparisons import mix_expected_rates, need_profiles, rate_change_drivers, similar_schools

REPORT = "year int, entity_type string, state_id string, breakdown string, value_numerator long, value_denominator long"


def report(spark, rows):
    df = spark.createDataFrame([(y, "school", s, b, n, d) for y, s, b, n, d in rows], REPORT)
    return df.withColumn("value", F.col("value_numerator") / F.col("value_denominator") * 100)


def test_expected_rates_by_hand(spark):
    poor, other = "Econ Disadv", "Not Econ Disadv"
    rows = [
        (2021, "00010001", poor, 10, 40), (2021, "00010001", other, 30, 60),
        (2021, "00010002", poor, 20, 60), (2021, "00010002", other, 30, 40), (2021, "00010003", poor, 1, 1),
    ]
    # Common rates: 30 of 100 and 60 of 100.  Expected: .4 x 30 + .6 x 60 = 48 and .6 x 30 + .4 x 60 = 42.
    found = {r.state_id: (r.rate, r.expected_rate, r.ratio) for r in mix_expected_rates(report(spark, rows)).collect()}
    assert found == {
        "00010001": pytest.approx((40, 48, 40 / 48)), "00010002": pytest.approx((50, 42, 50 / 42)),
    }


def test_weighted_means_of_rate_and_expected_rate_agree(spark, sf001):
    schools = jobs.report_by_entity(spark, sf001).filter(
        "entity_type = 'school' AND breakdown IN ('Econ Disadv', 'Not Econ Disadv')"
    )
    weights = schools.groupBy("year", "state_id").agg(F.sum("value_denominator").alias("w"))
    means = (
        jobs.mix_expected_rates(spark, sf001).join(weights, ["year", "state_id"]).groupBy("year")
        .agg(*(F.sum(F.col(c) * F.col("w")) / F.sum("w") for c in ("rate", "expected_rate"))).collect()
    )
    assert means and all(rate == pytest.approx(expected) for _, rate, expected in means)


def test_drivers_by_hand(spark):
    rows = [
        (2020, "00010001", "Asian", 10, 50), (2020, "00010002", "Asian", 40, 50),
        (2021, "00010001", "Asian", 30, 75), (2021, "00010003", "Asian", 25, 25),
    ]
    # Rates 50 and 55, middle 52.5; school 1: share .5 to .75, rate 20 to 40.
    (found,) = rate_change_drivers(report(spark, rows)).collect()
    assert tuple(found)[:3] == (2021, "0001", "Asian")
    assert list(found)[3:] == pytest.approx([50, 55, 12.5, -5.625, 11.875, -13.75])


def test_the_four_drivers_add_up(spark, sf001):
    found = jobs.rate_change_drivers(spark, sf001).collect()
    assert found
    for r in found:
        parts = r.within_schools + r.between_schools + r.new_schools + r.gone_schools
        assert parts == pytest.approx(r.rate_current - r.rate_last, abs=1e-9)


def test_need_profiles_by_hand(spark):
    rows = [
        (2021, "00010001", "All Students", 10, 30), (2021, "00010001", "Econ Disadv", 1, 20), (2021, "00010001", "SwD", 1, 1),
        (2021, "00010002", "SwD", 1, 1),
    ]
    (found,) = need_profiles(report(spark, rows)).collect()
    assert (found.state_id, found.profile) == ("00010001", [666, 0, 33])


def test_peers_match_a_search_through_all_schools(spark):
    rng = random.Random(3)
    spot = lambda width: [rng.randrange(width) for _ in range(3)]
    # Years: dense and sparse parts, one profile for nearly all, fewer schools than peers, a single school.
    profiles = {
        2018: [spot(1000) for _ in range(150)] + [spot(12) for _ in range(250)] + [[90_000, 0, 5]],
        2019: [[0, 0, 0]] * 60 + [[7, 7, 7], [1, 0, 0]], 2020: [spot(50) for _ in range(7)], 2021: [[1, 2, 3]],
    }
    rows = [(y, f"{i:08d}", float(i), p) for y, ps in profiles.items() for i, p in enumerate(rng.sample(ps, len(ps)))]
    found = {}
    schools = spark.createDataFrame(rows, "year int, state_id string, rate double, profile array<long>")
    for r in similar_schools(schools).collect():
        found.setdefault((r.year, r.state_id, r.rate), []).append((r.rank, r.distance, r.peer_state_id, r.peer_rate))
    for year, school, rate, profile in rows:
        near = sorted(
            (sum((a - b) ** 2 for a, b in zip(profile, p)), s, v) for y, s, v, p in rows if y == year and s != school
        )[:10]
        assert sorted(found.get((year, school, rate), [])) == [(i + 1, *n) for i, n in enumerate(near)]


def test_the_search_for_similar_schools_broadcasts_no_grid(spark):
    rows = "year int, state_id string, rate double, profile array<bigint>"
    schools = spark.createDataFrame([(2021, f"{i:08}", 50.0, [i, i, i]) for i in range(30)], rows)
    plan = similar_schools(schools)._jdf.queryExecution().executedPlan().toString()
    searches = [line for line in plan.splitlines() if "Join [year" in line and "level" in line and "Inner" in line]
    assert searches and all("SortMergeJoin" in line for line in searches)
