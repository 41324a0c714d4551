"""School entity resolution: codes that denote the same school across years and files.

Two school codes (state_ids) are linked when they sit in the same district
and carry at least one common normalized name; clusters are the connected
components of those links.  Names are normalized once per distinct
(district, spelling), after the raw rows have been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.text import normalized_name
from ratekit.operators.graph import connected_components
from ratekit.plans.prepare import tag_rows
from ratekit.spec import DEFAULT_SPEC, RateSpec


def school_codes_with_names(enrollment: DataFrame, completion: DataFrame, spec: RateSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct (state_id, district code, raw SCHOOL_NAME) over school rows of both raw tables."""
    cols = ["SCHOOL_YEAR", "DISTRICT_CODE", "SCHOOL_CODE", "SCHOOL_NAME", "GROUP_BY_VALUE", "STUDENT_COUNT"]
    rows = tag_rows(enrollment.select(*cols).unionByName(completion.select(*cols)), spec)
    return (
        rows.filter(F.col("entity_type") == "school")
        .select("state_id", F.substring("state_id", 1, spec.code_width).alias("district"), "SCHOOL_NAME")
        .distinct()
    )


def school_entity_resolution(
    enrollment: DataFrame, completion: DataFrame, spec: RateSpec = DEFAULT_SPEC
) -> DataFrame:
    """One row per school state_id: its cluster (smallest state_id of the component) and cluster size."""
    codes = school_codes_with_names(enrollment, completion, spec)
    memberships = (
        codes.filter(F.col("SCHOOL_NAME").isNotNull())
        .withColumn("name_key", normalized_name("SCHOOL_NAME"))
        .select(
            F.col("state_id").alias("node"),
            F.concat_ws("\u0000", F.col("district"), F.col("name_key")).alias("group"),
        )
    )
    nodes = codes.select(F.col("state_id").alias("node")).distinct()
    components = connected_components(nodes, memberships)
    sizes = components.groupBy("component").agg(F.count("*").cast("bigint").alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("state_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
