"""Outputs replace only what this library wrote; other data at a location is left alone."""

from __future__ import annotations

import os

import pytest
from helpers import sorted_rows

from ratekit.session import ForeignOutputError
from ratekit.sources.report_io import export_report_text, read_text_export, write_table
from ratekit.spec import REPORT_DDL


def test_a_folder_with_foreign_files_is_never_replaced(spark, tmp_path):
    foreign = tmp_path / "theirs"
    foreign.mkdir()
    (foreign / "notes.txt").write_text("kept")  # made-up file standing for someone else's data
    with pytest.raises(ForeignOutputError):
        write_table(spark.range(3), str(foreign))
    assert (foreign / "notes.txt").read_text() == "kept"


def test_own_output_is_replaced_and_interrupted_writes_are_redone(spark, tmp_path):
    ours = str(tmp_path / "ours")
    write_table(spark.range(3), ours)
    write_table(spark.range(5), ours)
    assert spark.read.parquet(ours).count() == 5
    interrupted = tmp_path / "interrupted"
    (interrupted / "_temporary").mkdir(parents=True)
    write_table(spark.range(2), str(interrupted))
    assert spark.read.parquet(str(interrupted)).count() == 2
    assert os.path.exists(os.path.join(ours, "_ratekit_output"))


def test_text_exports_keep_every_text_and_null(spark, tmp_path):
    # Names made up for the test: line breaks, quotes, separators, outer spaces, marks that mean NULL elsewhere.
    names = ["a\nb", "a\r\nb\r", "", None, '"', '""', ' "q", ', "\\", '\\"', "\\N", "null", "NULL", "\0", "é\t,", "#x"]
    row = lambda i, name: (2021, "WI", "school", f"{i:08d}", name, name, "Percent", "Asian", 1, 3, 1 / 3, None)
    report = spark.createDataFrame([row(i, name) for i, name in enumerate(names)], REPORT_DDL)
    export_report_text(report, str(tmp_path / "export"))
    back = read_text_export(spark, str(tmp_path / "export"))
    typed = back.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in report.schema])
    assert sorted_rows(typed) == sorted_rows(report)


def test_partitions_are_written_side_by_side(spark, tmp_path, monkeypatch):
    key, during = "spark.sql.maxConcurrentOutputFileWriters", []
    rows = spark.range(100).selectExpr("id", "id % 7 AS part")
    writer, before = type(rows.write), spark.conf.get(key)
    save = writer.save
    monkeypatch.setattr(writer, "save", lambda *args: during.append(int(spark.conf.get(key))) or save(*args))
    write_table(rows, str(tmp_path / "parts"), partition_by=["part"])
    assert during[0] >= 7 and spark.conf.get(key) == before
    assert sorted_rows(spark.read.parquet(str(tmp_path / "parts"))) == sorted_rows(rows)
