"""Agency CSV deliveries land through the same validated ingest.

The files are made up for the test: a completion header with a trailing
space, quoted names with commas, a suppressed count and a malformed cohort.
"""

from __future__ import annotations

import pytest

from ratekit import jobs
from ratekit.sources.raw import MissingColumnsError, header_catalogue, read_landed_csv, read_landed_parquet

CSV = (
    "SCHOOL_YEAR,DISTRICT_CODE ,SCHOOL_CODE,DISTRICT_NAME,SCHOOL_NAME,GROUP_BY,GROUP_BY_VALUE,COHORT,TIMEFRAME,"
    "COMPLETION_STATUS,STUDENT_COUNT\n"
    '2020-21,7,20,Alder,"Central High, East Campus",Gender,Female,2021,4-Year rate,'
    "Completed - Regular High School Diploma,12\n"
    "2020-21,7,20,Alder,Central High,Gender,Male,2021,4-Year rate,Completed - Regular High School Diploma,*\n"
    "2020-21,7,20,Alder,Central High,Gender,Male,20x1,4-Year rate,Completed - Regular High School Diploma,3\n"
)


def test_csv_files_land_with_trimmed_headers_and_file_lineage(spark, tmp_path):
    folder = tmp_path / "landing" / "hs_completion"
    folder.mkdir(parents=True)
    (folder / "hs_completion_certified_2020-21.csv").write_text(CSV)
    out = str(tmp_path / "out")
    typed = jobs.completion_ingest(spark, str(tmp_path / "landing"), out_dir=out, source_format="csv")
    rows = sorted((r.school_name, r.student_count, r.suppressed, r.file_name) for r in typed.collect())
    assert rows == [
        ("Central High", None, True, "hs_completion_certified_2020-21.csv"),
        ("Central High, East Campus", 12, False, "hs_completion_certified_2020-21.csv"),
    ]
    assert typed.filter("ingested_at IS NULL").count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r.reason for r in quarantine] == ["bad_cohort"]


def test_files_with_other_column_orders_and_header_spaces_land_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("DISTRICT_CODE,SCHOOL_CODE,SCHOOL_NAME\n0007,0020,Alder\n")
    (tmp_path / "b.csv").write_text("SCHOOL_CODE ,SCHOOL_NAME, DISTRICT_CODE\n0021,Birch,0008\n")
    rows = read_landed_csv(spark, str(tmp_path)).collect()
    found = sorted((r.file_name, r.DISTRICT_CODE, r.SCHOOL_CODE, r.SCHOOL_NAME) for r in rows)
    assert found == [("a.csv", "0007", "0020", "Alder"), ("b.csv", "0008", "0021", "Birch")]


def test_line_breaks_quotes_and_spaces_in_fields_survive(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"SCHOOL_CODE\n",SCHOOL_NAME,GROUP_BY\n0021," Birch ""A"",\nEast ",\n0022,"",x\n')
    rows = read_landed_csv(spark, str(tmp_path), ("SCHOOL_CODE",)).collect()
    found = sorted((r.SCHOOL_CODE, r.SCHOOL_NAME, r.GROUP_BY) for r in rows)
    assert found == [("0021", ' Birch "A",\nEast ', None), ("0022", None, "x")]


def test_a_file_without_a_required_column_or_with_it_twice_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("SCHOOL_CODE,SCHOOL_NAME\n1,Alder\n")
    for header in ("SCHOOL_NAME,X", "SCHOOL_CODE,SCHOOL_CODE ", "SCHOOL_CODE,SCHOOL_CODE"):
        (tmp_path / "b.csv").write_text(f"{header}\n1,2\n")
        with pytest.raises(MissingColumnsError):
            read_landed_csv(spark, str(tmp_path), ("SCHOOL_CODE",))


def test_headers_of_many_files_are_read_in_one_pass(spark, tmp_path):
    folder = tmp_path / "many files"
    for i in range(40):
        (folder / str(i)).mkdir(parents=True)
        header = ("SCHOOL_CODE,NAME", 'NAME,"SCHOOL_CODE\n\n"')[i % 2]
        (folder / str(i) / "a.csv").write_text(f"{header}\n" + "1,2\n" * 300)
    (folder / "empty.csv").write_text("")
    tracker, group = spark.sparkContext.statusTracker(), "header pass"
    spark.sparkContext.setJobGroup(group, "")
    found = header_catalogue(spark, str(folder))
    jobs_run = len(tracker.getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("", "")
    assert {header: len(files) for header, files in found.items()} == {
        ("SCHOOL_CODE", "NAME"): 20, ("NAME", "SCHOOL_CODE\n\n"): 20, (): 1,
    }
    assert jobs_run < 12
    rows = read_landed_csv(spark, str(folder))
    assert rows.groupBy("SCHOOL_CODE", "NAME").count().count() == 2 and rows.count() == 12_000


def test_an_empty_landing_folder_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        read_landed_csv(spark, str(tmp_path))


def test_long_lists_of_files_are_joined(spark, sf0001, tmp_path, monkeypatch):
    whole = jobs.completion_ingest(spark, sf0001, out_dir=str(tmp_path / "a"))
    monkeypatch.setattr("ratekit.plans.ingest.MOST_FILES_IN_FILTER", 0)
    joined = jobs.completion_ingest(spark, sf0001, out_dir=str(tmp_path / "b"))
    assert joined.count() == whole.count() > 0 and joined.exceptAll(whole).count() == 0


def test_parquet_files_with_differing_headers_land_by_name(spark, tmp_path):
    folder = str(tmp_path / "t.parquet")
    spark.createDataFrame([("0007", "0020")], "DISTRICT_CODE string, SCHOOL_CODE string").write.parquet(folder)
    spark.createDataFrame([("0021", "0008")], "SCHOOL_CODE string, `DISTRICT_CODE ` string").write.mode("append").parquet(folder)
    rows = read_landed_parquet(spark, str(tmp_path), "t").collect()
    assert sorted((r.DISTRICT_CODE, r.SCHOOL_CODE) for r in rows) == [("0007", "0020"), ("0008", "0021")]
