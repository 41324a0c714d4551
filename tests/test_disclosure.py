"""The suppression plan: a cascade worked out by hand, and all stored rows against a plain loop over families."""

from __future__ import annotations

import pytest
from helpers import completion_df, completion_row, enrollment_df, enrollment_row, sorted_rows
from oracle import assert_matches_sql

from ratekit import jobs
from ratekit.plans.disclosure import (
    GROUP_FAMILIES, REPORT_CELLS_SQL, report_cells, suppression_plan, without_held_back,
)
from ratekit.sources.raw import read_completion, read_enrollment
from ratekit.spec import REPORTED_BREAKDOWNS


def plan_by_loop(cells):
    """The same plan from lists of cells: (year, entity_type, state_id, breakdown, reported, side, amount, hidden)."""
    families = {}
    for year, kind, state_id, breakdown, _, side, amount, _ in cells:
        key = (year, kind, state_id, breakdown)
        names = [
            (("groups", name, kind, state_id), breakdown == "All Students")
            for name, groups in GROUP_FAMILIES.items() if breakdown in (*groups, "All Students")
        ]
        if kind != "state":
            names.append((("schools", state_id[:4], breakdown), kind == "district"))
        if kind != "school":
            names.append((("districts", breakdown), kind == "state"))
        for name, is_total in names:
            families.setdefault((side, year, name), []).append((amount, state_id, breakdown, key, is_total))
    families = {f: m for f, m in families.items() if len({is_total for *_, is_total in m}) == 2}
    hidden = {(c[5], c[:4]) for c in cells if c[7]}
    exposing, held, rounds = None, set(), 0
    while True:
        exposed = [(f[0], m) for f, m in families.items() if sum((f[0], c[3]) in hidden for c in m) == 1]
        if exposing is None:
            exposing = {c[3] for _, m in exposed for c in m}
        if not exposed:
            break
        rounds += 1
        chosen = {min(c[:4] for c in m if (side, c[3]) not in hidden)[3] for side, m in exposed}
        held |= chosen
        hidden |= {(side, key) for key in chosen for side in ("enrolled", "completed")}
    reported = {c[:4] for c in cells if c[4]}
    return sorted_rows([(*key, key in exposing, key in held) for key in reported]), rounds


def test_group_families_cover_the_reported_groups_once():
    groups = [g for family in GROUP_FAMILIES.values() for g in family]
    assert sorted([*groups, "All Students"]) == sorted(REPORTED_BREAKDOWNS)


def test_a_cascade_of_three_rounds(spark):
    """Worked out by hand.  District 0007 has two schools; completers are always twice the enrollees.

    Round 1: of school 0020 Female is suppressed, so Male (30) would give it away and is held back.
    Round 2: among the Male counts of the district only that one is hidden; that of school 0021 (20) is held back.
    Round 3: of school 0021 only Male is hidden; Female (15) is held back, and all families are safe.
    """
    counts = {
        ("20", "All Students"): 70, ("20", "Female"): None, ("20", "Male"): 30,
        ("21", "All Students"): 35, ("21", "Female"): 15, ("21", "Male"): 20, (None, "Male"): 50,
    }
    place = lambda school: {"school": school, "school_name": "Central High" if school else "[Districtwide]"}
    e = enrollment_df(spark, [enrollment_row(label=g, count=str(n or "*"), **place(s)) for (s, g), n in counts.items()])
    c = completion_df(spark, [completion_row(label=g, count=str(2 * (n or 40)), **place(s)) for (s, g), n in counts.items()])
    cells = report_cells(e, c)
    expected = [
        (2021, "district", "0007", "Male", False, False),
        (2021, "school", "00070020", "All Students", True, False),
        (2021, "school", "00070020", "Male", True, True),
        (2021, "school", "00070021", "All Students", False, False),
        (2021, "school", "00070021", "Female", False, True),
        (2021, "school", "00070021", "Male", False, True),
    ]
    assert sorted_rows(suppression_plan(cells)) == expected
    assert plan_by_loop([tuple(r) for r in cells.collect()]) == (expected, 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    cells = report_cells(read_enrollment(spark, path), read_completion(spark, path))
    assert_matches_sql(cells, path, REPORT_CELLS_SQL)
    expected, _ = plan_by_loop([tuple(r) for r in cells.collect()])
    plan = jobs.subgroup_suppression_plan(spark, path)
    assert sorted_rows(plan) == expected
    report = jobs.report_by_entity(spark, path)
    assert plan.count() == report.count()
    assert without_held_back(report, plan).count() == plan.filter("NOT hold_back").count()


def test_no_rows(spark):
    assert suppression_plan(report_cells(enrollment_df(spark, []), completion_df(spark, []))).count() == 0
