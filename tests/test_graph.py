"""Connected components against union-find on chains, stars and random links."""

from __future__ import annotations

import random

from ratekit.operators.graph import component_roots, connected_components


def _union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def _found(spark, links):
    rows = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_a_chain_of_300_links_in_random_order_is_one_component(spark):
    order = list(range(301))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:]))
    assert set(_found(spark, links).values()) == {0}


def test_random_links_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    expected = _union_find([x for x in links if x[0] != x[1]])
    assert _found(spark, links) == expected


def test_no_links_and_null_ends(spark):
    assert _found(spark, [(None, 1), (2, 2)]) == {}


def test_membership_groups_link_their_nodes(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdef"], "node string")
    groups = spark.createDataFrame([("b", "1"), ("c", "1"), ("c", "2"), ("e", "2"), ("f", None)], "node string, group string")
    found = {r.node: r.component for r in connected_components(nodes, groups).collect()}
    assert found == {"a": "a", "b": "b", "c": "b", "d": "d", "e": "b", "f": "f"}
