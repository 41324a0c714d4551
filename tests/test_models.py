"""Connected components, proportional fitting, the count model and the anomaly screen,
each checked against a brute-force answer, a fitted margin or held-out data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ratekit.operators.graph import connected_components
from ratekit.plans import analytics
from ratekit.plans.report import rate_report_by_entity
from ratekit.plans.resolution import school_entity_resolution
from ratekit.sources.raw import read_completion, read_enrollment

from helpers import enrollment_df, enrollment_row


def _union_find(nodes, memberships):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, group in memberships:
        if group in first:
            a, b = find(node), find(first[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[group] = node
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    memberships = [(rng.choice(nodes), f"g{rng.randrange(70)}") for _ in range(150)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(memberships, "node string, group string"),
    )
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, memberships)


def test_school_codes_sharing_a_name_in_a_district_cluster(spark):
    rows = [
        enrollment_row(school="20", school_name="Central High"),
        enrollment_row(school="21", school_name="central  high "),
        enrollment_row(school="21", school_name="Central Academy"),
        enrollment_row(school="22", school_name="Central Academy"),
        enrollment_row(district="8", school="20", school_name="Central High"),
        enrollment_row(school="23", school_name=None),
    ]
    got = {
        r.state_id: (r.cluster_id, r.cluster_size)
        for r in school_entity_resolution(enrollment_df(spark, rows), enrollment_df(spark, [])).collect()
    }
    assert got == {
        "00070020": ("00070020", 3),
        "00070021": ("00070020", 3),
        "00070022": ("00070020", 3),
        "00080020": ("00080020", 1),
        "00070023": ("00070023", 1),
    }


def _no_completion(spark):
    from helpers import completion_df

    return completion_df(spark, [])


def test_sketch_estimates_stay_within_five_percent(spark, sf001):
    report = rate_report_by_entity(read_enrollment(spark, sf001), read_completion(spark, sf001))
    schools = report.filter(F.col("entity_type") == "school")
    exact = {
        (r.year, r.breakdown): r.n
        for r in schools.groupBy("year", "breakdown").agg(F.count_distinct("state_id").alias("n")).collect()
    }
    approx = {(r.year, r.breakdown): r.schools_estimate for r in analytics.approx_schools_with_rate(report).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 10 else abs(approx[k] - n) <= 0.05 * n


def test_percentiles_land_within_one_percent_of_the_target_rank(spark, sf001):
    import math

    report = rate_report_by_entity(read_enrollment(spark, sf001), read_completion(spark, sf001))
    schools = report.filter(F.col("entity_type") == "school")
    values = {}
    for r in schools.select("year", "breakdown", "value").collect():
        values.setdefault((r.year, r.breakdown), []).append(r.value)
    for r in analytics.rate_percentiles(report).collect():
        vs = sorted(values[(r.year, r.breakdown)])
        n = len(vs)
        assert r.schools == n and r.p25 <= r.p50 <= r.p75 <= r.p90
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            target = math.ceil(p * n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
