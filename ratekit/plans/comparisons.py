"""Fair comparisons of schools and districts: rates against what the mix of students would suggest, what
moved a district's rate, and the schools whose students are most alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.columns import percent_rate
from ratekit.plans.report import RATE_REPORT_BY_ENTITY_SQL
from ratekit.spec import DEFAULT_SPEC, RateSpec

NEED_GROUPS = ("Econ Disadv", "Not Econ Disadv")
PROFILE_GROUPS = ("Econ Disadv", "ELL/LEP", "SwD")


def mix_expected_rates(report: DataFrame, groups: tuple[str, str] = NEED_GROUPS) -> DataFrame:
    """Each school's rate against the rate expected from its share of ``groups``, per year.

    The expected rate applies the two groups' common rates, over all schools
    that report both, to the school's own numbers of completers.
    """
    first, second = groups

    def of(group: str, column: str):
        return F.sum(F.when(F.col("breakdown") == group, F.col(column)))

    schools = (
        report.filter((F.col("entity_type") == "school") & F.col("breakdown").isin(first, second))
        .groupBy("year", "state_id")
        .agg(*(of(g, f"value_{side}").alias(f"{side}_{i}") for i, g in enumerate(groups) for side in ("numerator", "denominator")))
        .filter("denominator_0 IS NOT NULL AND denominator_1 IS NOT NULL")
    )
    common = schools.groupBy("year").agg(
        *(percent_rate(F.sum(f"numerator_{i}"), F.sum(f"denominator_{i}")).alias(f"common_{i}") for i in (0, 1))
    )
    completers = F.col("denominator_0") + F.col("denominator_1")
    expected = F.col("common_0") * F.col("denominator_0") + F.col("common_1") * F.col("denominator_1")
    return (
        schools.join(F.broadcast(common), "year")  # one row per year
        .withColumns(
            {
                "rate": percent_rate(F.col("numerator_0") + F.col("numerator_1"), completers),
                "expected_rate": expected / completers,
            }
        )
        .select("year", "state_id", "rate", "expected_rate", F.try_divide("rate", "expected_rate").alias("ratio"))
    )


def rate_change_drivers(report: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """What moved a district's rate since the year before, from its schools' rows; the four parts add up to the change.

    ``within_schools``: schools' own rates changed.  ``between_schools``:
    completers moved between schools with high and low rates.  ``new_schools``
    and ``gone_schools``: schools with rows in one of the two years only.
    """
    district = [F.col("year"), F.substring("state_id", 1, spec.code_width).alias("district_code"), F.col("breakdown")]
    figures = F.struct("value_numerator", "value_denominator", "value")
    schools = report.filter(F.col("entity_type") == "school").select(*district, "state_id", figures.alias("of"))
    keys = ["year", "district_code", "breakdown"]
    # Every row counts in its own year, and as the year before in the next.
    spans = schools.withColumn("now", F.lit(True)).unionByName(
        schools.withColumns({"year": F.col("year") + 1, "now": F.lit(False)})
    )
    last, now = F.col("last"), F.col("current")
    pairs = spans.groupBy(*keys, "state_id").agg(
        F.max(F.when(~F.col("now"), F.col("of"))).alias("last"), F.max(F.when(F.col("now"), F.col("of"))).alias("current")
    )
    totals = (
        pairs.groupBy(*keys)
        .agg(
            *(
                F.sum(f"{side}.value_{part}").alias(f"{side}_{part}")
                for side in ("last", "current") for part in ("numerator", "denominator")
            )
        )
        .filter("last_denominator > 0 AND current_denominator > 0")
        .select(
            *keys, "last_denominator", "current_denominator",
            percent_rate("last_numerator", "last_denominator").alias("rate_last"),
            percent_rate("current_numerator", "current_denominator").alias("rate_current"),
        )
    )
    share_last = last["value_denominator"] / F.col("last_denominator")
    share_now = now["value_denominator"] / F.col("current_denominator")
    middle = (F.col("rate_last") + F.col("rate_current")) / 2
    stayed = last.isNotNull() & now.isNotNull()
    parts = {
        "within_schools": F.when(stayed, (share_last + share_now) / 2 * (now["value"] - last["value"])),
        "between_schools": F.when(stayed, (share_now - share_last) * ((last["value"] + now["value"]) / 2 - middle)),
        "new_schools": F.when(last.isNull(), share_now * (now["value"] - middle)),
        "gone_schools": F.when(now.isNull(), -share_last * (last["value"] - middle)),
    }
    return (
        pairs.join(totals, keys)
        .groupBy(*keys, "rate_last", "rate_current")
        .agg(*(F.coalesce(F.sum(part), F.lit(0.0)).alias(name) for name, part in parts.items()))
    )


def need_profiles(report: DataFrame, groups: tuple[str, ...] = PROFILE_GROUPS) -> DataFrame:
    """year, state_id, rate and ``profile`` of every school with an All Students row.

    The profile holds, per group, its completers in thousandths of all completers.
    """
    everyone = "All Students"
    size = F.max(F.when(F.col("breakdown") == everyone, F.col("value_denominator")))
    of = [F.max(F.when(F.col("breakdown") == g, F.col("value_denominator"))) for g in groups]
    return (
        report.filter((F.col("entity_type") == "school") & F.col("breakdown").isin(everyone, *groups))
        .groupBy("year", "state_id")
        .agg(
            F.max(F.when(F.col("breakdown") == everyone, F.col("value"))).alias("rate"),
            size.alias("size"), *(n.alias(f"n{i}") for i, n in enumerate(of)),
        )
        .filter("size IS NOT NULL")
        .select("year", "state_id", "rate", F.array(*(F.expr(f"coalesce(n{i} * 1000 div size, 0)") for i in range(len(of)))).alias("profile"))
    )


def similar_schools(schools: DataFrame, peers: int = 10) -> DataFrame:
    """The ``peers`` schools nearest to each school of ``schools`` (``need_profiles``), in the same year.

    Profiles lie in nested grids whose cells double in width.  A cell with
    more than ``peers`` schools bounds how far the nearest ones of its schools
    can be, so they all lie in it or in its neighbours one grid up: each
    profile looks only there, in the finest grid with such a cell.  Schools
    with one profile share their search, and only the first few of them by
    state_id can be anyone's peers.
    """
    enough = peers + 1  # a school finds itself, too
    first = Window.partitionBy("year", "profile").orderBy("state_id")
    members = (
        schools.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= enough)
        .groupBy("year", "profile").agg(F.collect_list(F.struct("state_id", "rate")).alias("members"))
    )
    # The widest grid of a year is a single cell; one row per year.
    top = schools.groupBy("year").agg(F.max(F.length(F.bin(F.array_max("profile")))).alias("top"))
    grids = (
        members.join(F.broadcast(top), "year")
        .withColumn("level", F.explode(F.sequence(F.lit(0), "top")))
        .withColumn("cell", F.expr("transform(profile, x -> shiftright(x, level))"))
    )
    filled = grids.groupBy("year", "level", "cell").agg(F.sum(F.size("members")).alias("n")).filter(F.col("n") >= enough)
    finest = F.min(F.when(F.col("n").isNotNull(), F.col("level")))
    searches = (
        grids.join(filled, ["year", "level", "cell"], "left").groupBy("year", "profile", "top").agg(finest.alias("finest"))
        .withColumn("level", F.least(F.coalesce(F.col("finest") + 1, "top"), "top"))
        # No peer is further than that cell's corners are apart; without such a cell every school is one.
        .withColumn("reach", F.coalesce(3 * F.pow(F.lit(4.0), "finest"), F.lit(float("inf"))))
    )
    steps = F.array(*(F.lit(i).cast("long") for i in (-1, 0, 1)))
    around = searches.withColumn("cell", F.expr("transform(profile, x -> shiftright(x, level))"))
    for i in range(len(PROFILE_GROUPS)):
        around = around.withColumn("step", F.explode(steps)).withColumn(
            "cell", F.transform("cell", lambda x, at: F.when(at == i, x + F.col("step")).otherwise(x))
        )
    gaps = [F.col("profile")[i] - F.col("other")[i] for i in range(len(PROFILE_GROUPS))]
    apart = sum((gap * gap for gap in gaps[1:]), gaps[0] * gaps[0])
    near = (
        # Both sides have many rows per profile, which the planner doesn't foresee: neither may be broadcast.
        around.select("year", "level", "cell", "profile", "reach").hint("merge")
        .join(grids.select("year", "level", "cell", F.col("profile").alias("other"), "members"), ["year", "level", "cell"])
        .filter(apart <= F.col("reach"))
        .select("year", "profile", apart.alias("distance"), F.explode("members").alias("peer"))
    )
    nearest = Window.partitionBy("year", "profile").orderBy("distance", "peer.state_id")
    found = (
        near.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= enough)
        .groupBy("year", "profile").agg(F.array_sort(F.collect_list(F.struct("n", "distance", "peer"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["peer"]["state_id"] != F.col("state_id")), 1, peers)
    return (
        schools.hint("merge").join(found, ["year", "profile"])
        .select("year", "state_id", "rate", F.posexplode(others).alias("at", "found"))
        .select(
            "year", "state_id", (F.col("at") + 1).alias("rank"), F.col("found.peer.state_id").alias("peer_state_id"),
            "found.distance", "rate", F.col("found.peer.rate").alias("peer_rate"),
        )
    )


# Reference SQL (DuckDB).
MIX_EXPECTED_RATES_SQL = f"""
WITH s AS (SELECT year, state_id, breakdown, value_numerator AS n, value_denominator AS d
           FROM ({RATE_REPORT_BY_ENTITY_SQL}) r WHERE entity_type = 'school'),
p AS (SELECT a.year, a.state_id, a.n AS n1, a.d AS d1, b.n AS n2, b.d AS d2 FROM s a JOIN s b USING (year, state_id)
      WHERE a.breakdown = 'Econ Disadv' AND b.breakdown = 'Not Econ Disadv'),
c AS (SELECT year, sum(n1) / sum(d1) * 100 AS c1, sum(n2) / sum(d2) * 100 AS c2 FROM p GROUP BY year),
e AS (SELECT p.year, state_id, (n1 + n2) / (d1 + d2) * 100 AS rate, (c1 * d1 + c2 * d2) / (d1 + d2) AS expected_rate
      FROM p JOIN c USING (year))
SELECT *, CASE WHEN expected_rate <> 0 THEN rate / expected_rate END AS ratio FROM e
"""

RATE_CHANGE_DRIVERS_SQL = f"""
WITH s AS (SELECT year, substr(state_id, 1, 4) AS district_code, breakdown, state_id, value_numerator AS n,
                  value_denominator AS d, value AS v FROM ({RATE_REPORT_BY_ENTITY_SQL}) r WHERE entity_type = 'school'),
t AS (SELECT year, district_code, breakdown, sum(d) AS total, sum(n) / sum(d) * 100 AS rate FROM s GROUP BY ALL),
b AS (SELECT c.year, c.district_code, c.breakdown, l.rate AS rate_last, c.rate AS rate_current, l.total AS total_last,
             c.total AS total_current, (l.rate + c.rate) / 2 AS m
      FROM t c JOIN t l ON l.year = c.year - 1 AND l.district_code = c.district_code AND l.breakdown = c.breakdown),
w AS (
  SELECT b.*, l.v AS v0, c.v AS v1, l.d / total_last AS s0, c.d / total_current AS s1
  FROM b JOIN (SELECT DISTINCT district_code, breakdown, state_id FROM s) i USING (district_code, breakdown)
  LEFT JOIN s l ON l.year = b.year - 1 AND l.state_id = i.state_id AND l.breakdown = i.breakdown
  LEFT JOIN s c ON c.year = b.year AND c.state_id = i.state_id AND c.breakdown = i.breakdown)
SELECT year, district_code, breakdown, rate_last, rate_current,
       coalesce(sum((s0 + s1) / 2 * (v1 - v0)), 0) AS within_schools,
       coalesce(sum((s1 - s0) * ((v0 + v1) / 2 - m)), 0) AS between_schools,
       coalesce(sum(s1 * (v1 - m)) FILTER (v0 IS NULL), 0) AS new_schools,
       coalesce(-sum(s0 * (v0 - m)) FILTER (v1 IS NULL), 0) AS gone_schools
FROM w GROUP BY ALL
"""

SIMILAR_SCHOOLS_SQL = f"""
WITH r AS (SELECT * FROM ({RATE_REPORT_BY_ENTITY_SQL}) q WHERE entity_type = 'school'),
s AS (SELECT year, state_id, any_value(value) FILTER (breakdown = 'All Students') AS rate,
             sum(value_denominator) FILTER (breakdown = 'All Students') AS size,
             coalesce(sum(value_denominator) FILTER (breakdown = 'Econ Disadv') * 1000 // size, 0) AS a,
             coalesce(sum(value_denominator) FILTER (breakdown = 'ELL/LEP') * 1000 // size, 0) AS b,
             coalesce(sum(value_denominator) FILTER (breakdown = 'SwD') * 1000 // size, 0) AS c
      FROM r GROUP BY year, state_id HAVING size IS NOT NULL),
p AS (SELECT s.year, s.state_id, o.state_id AS peer_state_id, s.rate, o.rate AS peer_rate,
             (s.a - o.a) ** 2 + (s.b - o.b) ** 2 + (s.c - o.c) ** 2 AS distance
      FROM s JOIN s o ON s.year = o.year AND s.state_id <> o.state_id)
SELECT year, state_id, row_number() OVER (PARTITION BY year, state_id ORDER BY distance, peer_state_id)::INTEGER AS rank,
       peer_state_id, distance::BIGINT AS distance, rate, peer_rate
FROM p QUALIFY rank <= 10
"""
