"""Connected components as iterated DataFrame joins, without a limit on the component's diameter.

Links are contracted by alternating two steps until nothing changes: every
node hands its larger neighbours to its smallest one, then every node points
itself and its remaining smaller neighbours at its smallest one.  Trees turn
into stars around the smallest node, and the rounds needed grow with the
logarithm of the diameter, not with the diameter.  A node with many
neighbours only meets grouped minimums (combined before the shuffle) and
joins on its own key, which adaptive execution can split.  Each round is
written to the shared folder, so plans stay short and a lost executor never
sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.session import stored


def _signature(links: DataFrame) -> tuple:
    hashed = F.sum(F.xxhash64("child", "parent").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), hashed).first())


def _contract(links: DataFrame) -> DataFrame:
    """One round over distinct (child, parent) links with parent < child."""
    ends = links.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
        links.select(F.col("parent").alias("u"), F.col("child").alias("v"))
    )
    lowest = ends.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    large = (
        ends.filter(F.col("v") > F.col("u"))
        .join(lowest, "u")
        .select(F.col("v").alias("child"), F.col("m").alias("parent"))
        .distinct()
    )
    parents = large.groupBy("child").agg(F.min("parent").alias("m"))
    hooked = large.join(parents, "child").filter(F.col("parent") > F.col("m"))
    return parents.select("child", F.col("m").alias("parent")).unionByName(
        hooked.select(F.col("parent").alias("child"), F.col("m").alias("parent"))
    ).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links`` (columns ``a`` and ``b``, any order).

    ``component`` is the smallest node reachable.  Links of a node to itself
    and links with a NULL end say nothing and are ignored, so a node that
    occurs only in such links is not returned.
    """
    links = stored(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct(),
        "links",
    )
    before = _signature(links)
    while before[0]:
        links = stored(_contract(links), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    children = links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return children.unionByName(roots)


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Component label per node: the smallest node id in its component.

    ``nodes`` has a ``node`` column (every node, linked or not);
    ``memberships`` has ``node`` and ``group``: the nodes of a group are
    linked.  A group with k members costs k links to its smallest node, not
    k^2 pairs.  Returns (node, component).
    """
    memberships = memberships.select("node", "group").distinct()
    smallest = memberships.groupBy("group").agg(F.min("node").alias("b"))
    links = memberships.join(smallest, "group").select(F.col("node").alias("a"), "b")
    return (
        nodes.select("node")
        .distinct()
        .join(component_roots(links), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
