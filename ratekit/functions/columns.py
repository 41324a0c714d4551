"""Column expressions shared by every rate job.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen; none of them depends on ANSI mode being on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratekit.spec import DEFAULT_SPEC, RateSpec

SCHOOL_YEAR_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_year(school_year: str | Column = "SCHOOL_YEAR") -> Column:
    """School year 'YYYY-YY' to its report year YYYY + 1 (int); NULL when malformed."""
    sy = col_(school_year)
    return F.when(sy.rlike(SCHOOL_YEAR_PATTERN), F.substring(sy, 1, 4).try_cast("int") + F.lit(1))


def cohort_text(school_year: str | Column = "SCHOOL_YEAR") -> Column:
    """The four-year cohort a school year reports: its end year, as text."""
    return report_year(school_year).cast("string")


def digit_count(count: str | Column = "STUDENT_COUNT") -> Column:
    """A suppressible count as bigint: digits only, anything else (the '*' marker) is NULL, never 0."""
    c = col_(count)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def standard_code(code: str | Column, spec: RateSpec = DEFAULT_SPEC) -> Column:
    """Fixed-width code: NULL becomes the missing-code slot, else left-padded (longer codes are cut)."""
    c = col_(code)
    return F.when(c.isNull(), F.lit(spec.missing_code)).otherwise(
        F.lpad(c, spec.code_width, spec.code_pad)
    )


def entity_type(school_name: str | Column = "SCHOOL_NAME", spec: RateSpec = DEFAULT_SPEC) -> Column:
    """'state' / 'district' for the roll-up markers, 'school' for anything else, NULL included."""
    n = col_(school_name)
    return (
        F.when(n == spec.statewide_marker, F.lit("state"))
        .when(n == spec.districtwide_marker, F.lit("district"))
        .otherwise(F.lit("school"))
    )


def state_id(
    etype: str | Column, district_code: str | Column, school_code: str | Column,
    spec: RateSpec = DEFAULT_SPEC,
) -> Column:
    """Entity code: the state literal, the district code, or district + school code."""
    t = col_(etype)
    return (
        F.when(t == "state", F.lit(spec.state_entity_id))
        .when(t == "district", col_(district_code))
        .otherwise(F.concat(col_(district_code), col_(school_code)))
    )


def percent_rate(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator x 100 as a double; NULL instead of an error on a zero denominator."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double")) * F.lit(100.0)


def null_safe_share(part: str | Column, total: str | Column) -> Column:
    """part / total as a double, NULL when either is NULL or the total is 0."""
    t = col_(total)
    return F.when(t != 0, col_(part).cast("double") / t.cast("double"))


def collapse_spaces(c: str | Column) -> Column:
    """Trim and collapse runs of white space to one space."""
    return F.trim(F.regexp_replace(col_(c), r"\s+", " "))
