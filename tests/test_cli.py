"""The command-line entry runs a job by name and writes or shows its result."""

from __future__ import annotations

from ratekit.__main__ import main


def test_cli_writes_a_result_and_passes_options(spark, sf0001, tmp_path):
    out = str(tmp_path / "asian")
    assert main(["schools_with_rate", sf0001, "--param", "breakdown=Asian", "--out", out]) == 0
    got = spark.read.parquet(out).first().num_schools
    from ratekit import jobs

    assert got == jobs.schools_with_rate(spark, sf0001, breakdown="Asian").first().num_schools


def test_cli_hands_the_output_folder_to_publishing_jobs(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["rate_report_by_entity", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_prints_the_plan(spark, sf0001, capsys):
    assert main(["coverage_by_year", sf0001, "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out
