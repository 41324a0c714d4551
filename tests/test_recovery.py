"""Missing school codes: which code fits, which stay missing, and the rates over mended rows, by hand."""

from __future__ import annotations

from helpers import completion_df, completion_row, enrollment_df, enrollment_row

from ratekit import jobs
from ratekit.plans.recovery import recovered_codes, recovered_rate_report, school_labels, unrecovered_schools


def _mended(spark, enrolled, completed):
    e, c = enrollment_df(spark, enrolled), completion_df(spark, completed)
    codes = recovered_codes(school_labels(e, c))
    report = {(r.year, r.state_id): (r.value_numerator, r.value_denominator, r.recovered_rows)
              for r in recovered_rate_report(e, c, codes).collect()}
    return report, {(r.raw_table, r.SCHOOL_NAME): r.reason for r in unrecovered_schools(codes).collect()}


def test_a_missing_code_comes_from_the_same_schools_other_rows(spark):
    # The completion table knows the code; case and outer spaces of the name don't matter.
    enrolled = [enrollment_row(school=None, school_name=" CENTRAL high "), enrollment_row(district=None, school=None, count="2")]
    report, missing = _mended(spark, enrolled, [completion_row()])
    assert report == {(2021, "00070020"): (7, 10, 2)} and missing == {}


def test_a_school_present_in_the_same_table_and_year_is_not_the_missing_one(spark):
    report, missing = _mended(spark, [enrollment_row(), enrollment_row(school=None)], [completion_row()])
    assert report == {(2021, "00070020"): (5, 10, 0)}
    assert missing == {("postsecondary_enrollment", "Central High"): "no_fit"}


def test_two_schools_of_one_name_leave_the_code_missing(spark):
    completed = [completion_row(), completion_row(school="21"), completion_row(school="30", school_name="North", district_name=None)]
    lost = [enrollment_row(school=None), enrollment_row(school="30", district=None, school_name="North"),
            enrollment_row(school=None, school_name=None)]
    report, missing = _mended(spark, lost, completed)
    assert report == {}
    # A missing district name equals none, and so does a missing school name.
    assert missing == {("postsecondary_enrollment", "Central High"): "several_fit",
                       ("postsecondary_enrollment", "North"): "no_fit", ("postsecondary_enrollment", None): "no_fit"}


def test_roll_ups_keep_their_codes(spark):
    report, missing = _mended(
        spark, [enrollment_row(school=None, school_name="[Districtwide]")], [completion_row(school=None, school_name="[Districtwide]")]
    )
    assert report == {(2021, "0007"): (5, 10, 0)} and missing == {}


def test_stored_rows_lose_nothing(spark, sf001, tmp_path):
    found = jobs.school_code_recovery(spark, sf001, out_dir=str(tmp_path / "out")).collect()
    assert sum(r.recovered_rows for r in found) > 0
    assert spark.read.parquet(str(tmp_path / "out" / "unrecovered_schools")).filter("reason IS NULL").count() == 0
