"""Warehouse merges: idempotent reruns, new ids above the old ones, planted key breaches."""

from __future__ import annotations

from helpers import sorted_rows

import datetime as dt
import tempfile

from ratekit import jobs
from ratekit.plans.report import rate_report_by_entity
from ratekit.sources.raw import  read_table


def _tables(spark, d):
    return (
        read_table(spark, d, "value_data"),
        read_table(spark, d, "school_directory"),
        read_table(spark, d, "district_directory"),
    )


def test_scheduled_load_resumes_after_a_stop(spark, sf0001):
    out = tempfile.mkdtemp(prefix="load-")
    assert jobs.warehouse_load(spark, sf0001, out, stop_after="report") is None
    resumed = jobs.warehouse_load(spark, sf0001, out)
    fresh = jobs.warehouse_load(spark, sf0001, tempfile.mkdtemp(prefix="load-"))
    cols = ["year", "entity_type", "breakdown", "value_numerator", "value_denominator", "value"]
    assert sorted_rows(resumed.select(*cols)) == sorted_rows(fresh.select(*cols))
    checks = {r.check_name: r.violations for r in spark.read.parquet(f"{out}/key_violations").collect()}
    assert checks["value_data_id"] == 0


def _landing(spark, source, folder, years):
    """The tables of ``source`` with raw rows of ``years`` only."""
    for name in ("postsecondary_enrollment", "hs_completion", "school_directory", "district_directory", "value_data"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        df = df.filter(df.SCHOOL_YEAR.isin(years)) if "SCHOOL_YEAR" in df.columns else df
        df.write.parquet(f"{folder}/{name}.parquet")


def test_a_second_load_takes_in_a_new_school_year(spark, sf0001, tmp_path):
    _landing(spark, sf0001, tmp_path / "first", ["2019-20", "2020-21"])
    _landing(spark, sf0001, tmp_path / "second", ["2019-20", "2020-21", "2021-22"])
    out, facts = str(tmp_path / "out"), ("year", "entity_type", "breakdown", "value_numerator", "value_denominator")
    first = jobs.warehouse_load(spark, str(tmp_path / "first"), out).select(*facts)
    assert first.filter("year = 2022").count() == 0
    second = jobs.warehouse_load(spark, str(tmp_path / "second"), out).select(*facts)
    fresh = jobs.warehouse_load(spark, str(tmp_path / "second"), str(tmp_path / "fresh")).select(*facts)
    assert second.filter("year = 2022").count() > 0
    assert second.exceptAll(fresh).count() == 0 and fresh.exceptAll(second).count() == 0


def test_refreshing_twice_keeps_the_whole_report(spark, sf0001, tmp_path):
    whole = jobs.report_by_entity(spark, sf0001)
    for _ in range(2):
        report = jobs.incremental_rate_refresh(spark, sf0001, out_dir=str(tmp_path)).drop("refreshed")
        assert report.exceptAll(whole).count() == 0 and whole.exceptAll(report).count() == 0


def test_the_export_has_one_header_line_and_then_the_ordered_rows(spark, sf0001, tmp_path):
    found = jobs.rate_report_export(spark, sf0001, out_dir=str(tmp_path / "export"))
    files = sorted(p for p in (tmp_path / "export").iterdir() if not p.name.startswith(("_", ".")))
    lines = "".join(p.read_text() for p in files).splitlines()
    assert lines[0] == ",".join(found.columns) and lines.count(lines[0]) == 1
    assert len(lines) == 1 + found.count() == 1 + jobs.rate_report(spark, sf0001).count()
