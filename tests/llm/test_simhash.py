"""SimHash components against brute force over all pairs."""

from __future__ import annotations

import random

import xxhash

from ratekit.llm.simhash import (
    _shared_segments, fingerprint, fingerprint_components, near_duplicates, without_near_duplicates,
)
from ratekit.session import stored


def _plain_fingerprint(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(fps, distance):
    parent = {f: f for f in fps}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in fps:
        for b in fps:
            if a < b and (a ^ b).bit_count() <= distance:
                ra, rb = root(a), root(b)
                parent[ra] = rb
    return root


def _signed(f):
    return f - (1 << 64) if f >> 63 else f


def _check(spark, fps, distance):
    rows = fingerprint_components(spark.createDataFrame([(_signed(f),) for f in fps], "fp long"), distance).collect()
    found = {r.node: r.component for r in rows}
    root, groups = _components(fps, distance), {}
    for f in fps:
        groups.setdefault(root(f), set()).add(_signed(f))
    expected = {f: min(g) for g in groups.values() if len(g) > 1 for f in g}
    assert found == expected


def test_dense_groups_and_chains_match_brute_force(spark):
    rng = random.Random(5)
    fps = set()
    for size in (150, 40, 1, 1, 1):  # a group around a centre, some members out of reach, and bystanders
        centre = rng.getrandbits(64)
        fps.add(centre)
        for _ in range(size):
            f = centre
            for bit in rng.sample(range(64), rng.randint(1, 7)):
                f ^= 1 << bit
            fps.add(f)
    chain = rng.getrandbits(64)
    for i in range(0, 60, 3):
        chain ^= 0b111 << i
        fps.add(chain)
    _check(spark, sorted(fps), 3)


def test_one_segment_kept_equal_while_the_other_is_far(spark):
    base = 0x123456789ABCDEF0
    fps = [base ^ x for x in (0, 1, 0b11, 0b1111 << 4, 0b11111 << 4, 0xFF << 8, 0x1FF << 8, 1 << 40)]
    _check(spark, fps, 3)
    _check(spark, fps, 1)


def test_rows_of_every_kind(spark):
    # Made up for the test: copies, a near copy, texts without words, a NULL id.
    long = " ".join(f"Word{i}" for i in range(400))
    rows = [
        (7, long, 1), (3, long, 1), (9, long + " More", 1), (4, None, 1), (2, "", 1), (5, " \n", 1),
        (6, "one two", 1), (None, "one TWO", 1), (None, "alone here now", 1), (7, long, 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = sorted(map(tuple, near_duplicates(docs).drop("component").collect()), key=str)
    prints = {t: _plain_fingerprint(t) for _, t, _ in rows}
    assert all(fingerprint(t) == f for t, f in prints.items())
    root, smallest = _components(sorted(set(prints.values())), 3), {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            r = root(prints[text])
            smallest[r] = min(smallest.get(r, doc_id), doc_id)
    expected = [(d, f"{prints[t]:016x}", smallest.get(root(prints[t]))) for d, t, _ in rows]
    assert found == sorted(expected, key=str)
    kept = {(r.doc_id, r.text) for r in without_near_duplicates(docs).collect()}
    assert kept == {(3, long), (2, ""), (6, "one two"), (None, "alone here now")}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_segment_keys_are_never_broadcast(spark):
    fps = stored(spark.range(100).selectExpr("id AS fp"), "few_fingerprints")
    plan = _shared_segments(fps, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
