"""One document per school: its college-going rates of all years and student groups, beside its district's and the state's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.plans.repair import LATEST_IDS_SQL, VALUE_DATA_REPAIR_SQL
from ratekit.plans.warehouse import latest_directory_ids
from ratekit.sources.report_io import write_table
from ratekit.spec import DEFAULT_SPEC, RateSpec

PROFILE_DDL = (
    "state_id string, name string, school_type string, district_name string, "
    "rates array<struct<year:int,breakdown:string,value:double,district_value:double,state_value:double>>"
)


def latest_entries(directory: DataFrame) -> DataFrame:
    """The directory rows that stand for their state_id."""
    return directory.join(latest_directory_ids(directory).select(F.col("entity_id").alias("id")), "id", "left_semi")


def school_profiles(
    repaired: DataFrame, school_directory: DataFrame, district_directory: DataFrame, spec: RateSpec = DEFAULT_SPEC
) -> DataFrame:
    """A row per school with a rate in the ``repaired`` facts; its ``rates`` ascend by year, then student group.

    Facts must refer to the directory rows that stand for their state_id, and have no repeated grain.
    """

    def facts(kind: str, value: str) -> DataFrame:
        rows = repaired.filter((F.col("entity_type") == kind) & F.col("value").isNotNull())
        return rows.select("year", "breakdown", "entity_id", F.col("value").alias(value))

    districts = latest_entries(district_directory).select(
        F.col("state_id").alias("district_code"), F.col("id").alias("district_id"), F.col("name").alias("district_name")
    )
    schools = latest_entries(school_directory).select(
        F.col("id").alias("entity_id"), "state_id", "name", "school_type",
        F.substring("state_id", 1, spec.code_width).alias("district_code"),
    )
    of_state = facts("state", "state_value").filter("entity_id IS NULL").drop("entity_id")
    of_district = facts("district", "district_value").withColumnRenamed("entity_id", "district_id")
    return (
        facts("school", "value")
        .join(schools, "entity_id")
        .join(districts, "district_code", "left")
        .join(of_district, ["district_id", "year", "breakdown"], "left")
        .join(of_state, ["year", "breakdown"], "left")
        .groupBy("entity_id", "state_id", "name", "school_type", "district_name")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("year", "breakdown", "value", "district_value", "state_value"))
            ).alias("rates")
        )
        .drop("entity_id")
    )


def publish_profiles(profiles: DataFrame, path: str) -> None:
    """Write the profiles as JSON, one document a line, replacing earlier output."""
    write_table(profiles, path, fmt="json", options={"ignoreNullFields": False})


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_DDL).json(path)


# Reference SQL (DuckDB).
SCHOOL_PROFILES_SQL = f"""
WITH f AS (SELECT * FROM ({VALUE_DATA_REPAIR_SQL}) v WHERE value IS NOT NULL),
s AS (SELECT d.* FROM school_directory d JOIN ({LATEST_IDS_SQL.format(kind="school")}) l ON d.id = l.survivor),
t AS (SELECT d.* FROM district_directory d JOIN ({LATEST_IDS_SQL.format(kind="district")}) l ON d.id = l.survivor)
SELECT s.state_id, s.name, s.school_type, t.name AS district_name,
       list(struct_pack(year := f.year, breakdown := f.breakdown, value := f.value, district_value := d.value,
                        state_value := w.value) ORDER BY f.year, f.breakdown) AS rates
FROM f JOIN s ON f.entity_type = 'school' AND f.entity_id = s.id
LEFT JOIN t ON t.state_id = substr(s.state_id, 1, 4)
LEFT JOIN f d ON d.entity_type = 'district' AND d.entity_id = t.id AND d.year = f.year AND d.breakdown = f.breakdown
LEFT JOIN f w ON w.entity_type = 'state' AND w.entity_id IS NULL AND w.year = f.year AND w.breakdown = f.breakdown
GROUP BY s.id, s.state_id, s.name, s.school_type, t.name
"""
