"""Domain constants of the college-going-rate load.

Everything the rate jobs hard-code lives here in one frozen ``RateSpec`` so a
job for another state, year or label list is a different spec, not a code
change. The defaults are the values of the state load this library was built
for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 18 student-group labels that the rate report publishes, matched exactly.
REPORTED_BREAKDOWNS: tuple[str, ...] = (
    "All Students",
    "Amer Indian",
    "Asian",
    "Black",
    "Econ Disadv",
    "ELL/LEP",
    "Eng Prof (Non-LEP)",
    "Female",
    "Hispanic",
    "Male",
    "Not Econ Disadv",
    "Not Migrant",
    "Pacific Isle",
    "SwD",
    "SwoD (students without disabilities)",
    "Two or More (two or more races)",
    "White",
    "Migrant",
)

# Completion statuses that count a student as a high-school completer.
COMPLETED_STATUSES: tuple[str, ...] = (
    "Completed - Regular High School Diploma",
    "Completed - High School Equivalency Diploma",
    "Completed - Other High School Completion Credential",
)

# Names of the raw columns each rate job needs, per raw table.
ENROLLMENT_REQUIRED: tuple[str, ...] = (
    "SCHOOL_YEAR",
    "DISTRICT_CODE",
    "SCHOOL_CODE",
    "DISTRICT_NAME",
    "SCHOOL_NAME",
    "GROUP_BY_VALUE",
    "INITIAL_ENROLLMENT",
    "STUDENT_COUNT",
)
COMPLETION_REQUIRED: tuple[str, ...] = (
    "SCHOOL_YEAR",
    "DISTRICT_CODE",
    "SCHOOL_CODE",
    "SCHOOL_NAME",
    "GROUP_BY_VALUE",
    "COHORT",
    "TIMEFRAME",
    "COMPLETION_STATUS",
    "STUDENT_COUNT",
)

# Full raw layouts as landed: every agency column is text, plus two lineage columns.
ENROLLMENT_COLUMNS: tuple[str, ...] = (
    "SCHOOL_YEAR",
    "DISTRICT_CODE",
    "SCHOOL_CODE",
    "DISTRICT_NAME",
    "SCHOOL_NAME",
    "GROUP_BY",
    "GROUP_BY_VALUE",
    "INITIAL_ENROLLMENT",
    "INSTITUTION_LEVEL",
    "STUDENT_COUNT",
    "file_name",
    "ingested_at",
)
COMPLETION_COLUMNS: tuple[str, ...] = (
    "SCHOOL_YEAR",
    "DISTRICT_CODE",
    "SCHOOL_CODE",
    "DISTRICT_NAME",
    "SCHOOL_NAME",
    "GROUP_BY",
    "GROUP_BY_VALUE",
    "COHORT",
    "TIMEFRAME",
    "COMPLETION_STATUS",
    "STUDENT_COUNT",
    "file_name",
    "ingested_at",
)

ENROLLMENT_TABLE = "postsecondary_enrollment"
COMPLETION_TABLE = "hs_completion"

# Column order of the published rate report.
REPORT_COLUMNS: tuple[str, ...] = (
    "year",
    "state",
    "entity_type",
    "state_id",
    "district_name",
    "school_name",
    "data_type",
    "breakdown",
    "value_numerator",
    "value_denominator",
    "value",
    "file_name",
)

REPORT_DDL = (
    "year int, state string, entity_type string, state_id string, district_name string, "
    "school_name string, data_type string, breakdown string, value_numerator bigint, "
    "value_denominator bigint, value double, file_name string"
)


@dataclass(frozen=True)
class RateSpec:
    """What a college-going-rate load hard-codes, as one value."""

    state: str = "WI"
    data_type: str = "Percent Enrolled in College Immediately Following High School"
    statewide_marker: str = "[Statewide]"
    districtwide_marker: str = "[Districtwide]"
    state_entity_id: str = "state"
    missing_code: str = "9999"
    code_width: int = 4
    code_pad: str = "0"
    numerator_timing: str = "First Fall"
    denominator_timeframe: str = "4-Year rate"
    suppression_marker: str = "*"
    breakdowns: tuple[str, ...] = field(default=REPORTED_BREAKDOWNS)
    completed_statuses: tuple[str, ...] = field(default=COMPLETED_STATUSES)
    enrollment_file_template: str = "postsecondary_enrollment_current_{school_year}.csv"
    all_students: str = "All Students"
    coverage_base: int = 365


DEFAULT_SPEC = RateSpec()
