"""Complementary suppression: which published rates would give a suppressed count away, and which to hold back.

Counts overlap: the groups of one breakdown add up to All Students, schools to
their district, districts to the state.  Such a total with its parts is a
*family*.  If exactly one count of a family is hidden, the others reveal it by
subtraction, so a second one has to be held back; that count belongs to other
families too, and may open one of those.  ``suppression_plan`` repeats this
until no family is open.

A family with two hidden counts is safe for good and leaves the work, so every
family is settled once and the rounds shrink.  Each round is one grouping by
family, combined before its shuffle, so the statewide families with all
districts need no task of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.plans.prepare import (
    KEPT_COMPLETION_SQL, KEPT_ENROLLMENT_SQL, KEY_COLUMNS, REPORTED_BREAKDOWNS_SQL, kept_completion, kept_enrollment,
)
from ratekit.session import stored
from ratekit.spec import DEFAULT_SPEC, RateSpec

#: Student groups that together make up All Students, by what they tell apart.
GROUP_FAMILIES: dict[str, tuple[str, ...]] = {
    "gender": ("Female", "Male"),
    "economic status": ("Econ Disadv", "Not Econ Disadv"),
    "language": ("ELL/LEP", "Eng Prof (Non-LEP)"),
    "migrant status": ("Migrant", "Not Migrant"),
    "disability": ("SwD", "SwoD (students without disabilities)"),
    "ethnicity": (
        "Amer Indian", "Asian", "Black", "Hispanic", "Pacific Isle", "Two or More (two or more races)", "White",
    ),
}


def report_cells(enrollment: DataFrame, completion: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """The counts behind the report: one row per report key and side that has kept rows.

    ``amount`` is the side's sum, ``reported`` tells whether the report has the
    key, and ``hidden`` whether the count is unpublished: its key isn't
    reported or one of its raw counts is suppressed.
    """

    def side(kept: DataFrame, name: str) -> DataFrame:
        return kept.groupBy(*KEY_COLUMNS).agg(
            F.struct(
                F.lit(name).alias("side"), F.sum("count").alias("amount"), (F.count_if(F.col("count").isNull()) > 0).alias("gap")
            ).alias(name)
        )

    both = side(kept_enrollment(enrollment, spec), "enrolled").join(
        side(kept_completion(completion, spec, reported_groups_only=True), "completed"), list(KEY_COLUMNS), "full"
    )
    reported = F.coalesce(F.col("enrolled.amount").isNotNull() & (F.col("completed.amount") > 0), F.lit(False))
    return (
        both.filter(F.col("year").isNotNull())
        .select(*KEY_COLUMNS, reported.alias("reported"), F.explode(F.array("enrolled", "completed")).alias("cell"))
        .filter(F.col("cell").isNotNull())
        .select(*KEY_COLUMNS, "reported", "cell.side", "cell.amount", (~F.col("reported") | F.col("cell.gap")).alias("hidden"))
    )


def _families(spec: RateSpec) -> Column:
    """The families of a count, each with a name and whether the count is its total."""
    breakdown, kind, state_id = F.col("breakdown"), F.col("entity_type"), F.col("state_id")

    def family(is_member: Column, is_total: Column | bool, *name: Column | str) -> Column:
        parts = [F.lit(n) if isinstance(n, str) else n for n in name]
        whole = F.concat_ws("|", F.col("side"), F.col("year").cast("string"), *parts)
        return F.when(is_member, F.struct(whole.alias("family"), F.lit(is_total).alias("is_total")))

    everyone = breakdown == spec.all_students
    among_groups = [
        family(everyone | breakdown.isin(*groups), everyone, "groups", name, kind, state_id)
        for name, groups in GROUP_FAMILIES.items()
    ]
    district = F.substring(state_id, 1, spec.code_width)
    among_entities = [
        family(kind.isin("school", "district"), kind == "district", "schools", district, breakdown),
        family(kind.isin("district", "state"), kind == "state", "districts", breakdown),
    ]
    return F.array_compact(F.array(*among_groups, *among_entities))


def _state(members: DataFrame) -> DataFrame:
    """Per family with a total and a part: how many counts are hidden, and which one to hold back next."""
    smallest = F.struct("amount", "state_id", "breakdown", "entity_type", "year")
    return (
        members.groupBy("family")
        .agg(
            F.count_if("hidden").alias("n_hidden"),
            F.min(F.when(~F.col("hidden"), smallest)).alias("next"),
            F.bool_or("is_total").alias("has_total"),
            F.bool_and("is_total").alias("only_total"),
        )
        .filter(F.col("has_total") & ~F.col("only_total"))
    )


def suppression_plan(cells: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """For each reported key of ``cells`` (as ``report_cells`` gives them): ``exposes`` and ``hold_back``.

    ``exposes``: its family has exactly one hidden count before anything is
    held back.  ``hold_back``: chosen in one of the rounds.  In a round every
    family with one hidden count holds back its smallest published one (ties:
    lowest state_id, then breakdown), and with it the key on both sides.
    """
    keys = list(KEY_COLUMNS)
    cells = stored(cells, "report_cells")
    open_families = stored(
        cells.select("*", F.explode(_families(spec)).alias("of")).select(*keys, "amount", "hidden", "of.*"), "families"
    )
    exposing, held = None, []
    while True:
        state = stored(_state(open_families), "family_state")
        exposed = state.filter("n_hidden = 1")
        if exposing is None:
            exposing = open_families.join(exposed, "family", "left_semi").select(*keys).distinct()
        if exposed.isEmpty():
            break
        held.append(stored(exposed.select("next.*").select(*keys).distinct(), "held_back"))
        # Exposed families now have two hidden counts; only those without any can still open.
        whole = open_families.join(state.filter("n_hidden = 0"), "family", "left_semi").drop("hidden")
        newly = held[-1].withColumn("chosen", F.lit(True))
        open_families = stored(
            whole.join(newly, keys, "left").withColumn("hidden", F.col("chosen").isNotNull()).drop("chosen"), "families"
        )
    chosen = cells.limit(0).select(*keys)
    for part in held:
        chosen = chosen.unionByName(part)
    return (
        cells.filter("reported").select(*keys).distinct()
        .join(exposing.withColumn("exposes", F.lit(True)), keys, "left")
        .join(chosen.distinct().withColumn("hold_back", F.lit(True)), keys, "left")
        .select(*keys, F.coalesce("exposes", F.lit(False)).alias("exposes"), F.coalesce("hold_back", F.lit(False)).alias("hold_back"))
    )


def without_held_back(report: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of a per-entity rate report that ``plan`` leaves to be published."""
    return report.join(plan.filter("hold_back"), list(KEY_COLUMNS), "left_anti")


# Reference SQL (DuckDB): the counts behind the report, one row per key and side.
REPORT_CELLS_SQL = f"""
WITH e AS (SELECT year, etype, sid, GROUP_BY_VALUE AS breakdown, sum(cnt)::BIGINT AS amount,
                  count(*) > count(cnt) AS gap FROM ({KEPT_ENROLLMENT_SQL}) GROUP BY ALL),
c AS (SELECT year, etype, sid, GROUP_BY_VALUE AS breakdown, sum(cnt)::BIGINT AS amount,
             count(*) > count(cnt) AS gap FROM ({KEPT_COMPLETION_SQL}) WHERE GROUP_BY_VALUE IN ({REPORTED_BREAKDOWNS_SQL}) GROUP BY ALL),
r AS (SELECT year, etype, sid, breakdown FROM e JOIN c USING (year, etype, sid, breakdown)
      WHERE e.amount IS NOT NULL AND c.amount > 0)
SELECT s.year::INTEGER AS year, s.etype AS entity_type, s.sid AS state_id, s.breakdown, r.year IS NOT NULL AS reported,
       side, amount, r.year IS NULL OR gap AS hidden
FROM (SELECT *, 'enrolled' AS side FROM e UNION ALL SELECT *, 'completed' AS side FROM c) s
LEFT JOIN r USING (year, etype, sid, breakdown)
"""
