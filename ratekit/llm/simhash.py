"""SimHash near-duplicates: fingerprints that differ in few bits, linked without comparing all pairs.

Each distinct fingerprint is cut into so few segments that two fingerprints
within the allowed distance differ by at most one bit in one of them.  Every
segment is indexed once per bit with that bit left out, so such two meet
under an equal key, and the distance of the two is then verified.

A key shared by many fingerprints never expands into all their pairs: first
each member is verified against the key's smallest member and the links are
contracted to components.  Keys whose members already lie in one component
hold nothing new; in the rest only members outside the key's largest
component are compared with members of other components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import lower_ascii, read_corpus, split_words, tidy, with_columns_schema
from ratekit.operators.graph import component_roots
from ratekit.session import stored

BITS, SEED = 64, 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64 bits; a bit is set if more than half of the word shingles' hashes have it set.

    Shingles count as often as they occur.  A text with fewer words is one
    shingle; a text without words has the fingerprint 0.
    """
    words = split_words(lower_ascii(text)) if text else []
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[" ".join(words)]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, SEED) for s in map(" ".join, zip(*runs))])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8)
    counts, n = np.zeros(BITS, np.int64), len(rows)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(rows[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fp``, the fingerprint's 64 bits as a signed long, in place of the text."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t or None, shingle_words) for t in batch["text"]], np.uint64)
            yield batch.drop(columns="text").assign(fp=found.view(np.int64))

    return docs.mapInPandas(tidy(compute), with_columns_schema(docs.drop("text"), "fp long"))


def _segment_keys(fps: DataFrame, max_distance: int) -> DataFrame:
    """(key, fp): every segment of every fingerprint with one bit left out, for each of its bits."""
    segments = max(1, (max_distance + 2) // 2)
    edges = [BITS * i // segments for i in range(segments + 1)]
    variants = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = ((1 << high) - (1 << low)) & ((1 << BITS) - 1)
        for bit in range(low, high):
            kept = mask & ~(1 << bit)
            signed = kept - (1 << BITS) if kept >> (BITS - 1) else kept
            # The bit that is left out also tells the segment, so (bit, rest) is the whole key.
            variants.append(F.struct(F.lit(bit).cast("byte").alias("bit"), F.col("fp").bitwiseAND(signed).alias("rest")))
    return fps.select(F.explode(F.array(*variants)).alias("key"), "fp")


def _shared_segments(fps: DataFrame, max_distance: int) -> DataFrame:
    """(key, fp, first): the segment keys that several fingerprints have, with the smallest of these."""
    # There is a row per fingerprint and bit, many times what the planner expects from the size of the files.
    # Without the hint it may send them all to every executor, by way of the driver.
    keys = _segment_keys(fps, max_distance).hint("merge")
    first = keys.groupBy("key").agg(F.min("fp").alias("first"), F.max("fp").alias("last"))
    return keys.join(first.filter("first < last").drop("last"), "key")


def _near(a: str, b: str, max_distance: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance


def fingerprint_components(fps: DataFrame, max_distance: int = 3) -> DataFrame:
    """(node, component) of distinct fingerprints ``fp`` linked at ``max_distance`` bits or fewer.

    Fingerprints without a link are not returned.
    """
    shared = stored(_shared_segments(fps, max_distance), "shared_segments")
    stars = stored(
        shared.filter((F.col("fp") != F.col("first")) & _near("fp", "first", max_distance))
        .select(F.col("fp").alias("a"), F.col("first").alias("b"))
        .distinct(),
        "fingerprint_links",
    )
    labels = component_roots(stars)
    members = shared.hint("merge").join(labels, F.col("fp") == F.col("node"), "left").select(
        "key", "fp", F.coalesce("component", "fp").alias("component")
    )
    sizes = members.groupBy("key", "component").count()
    mixed = (
        sizes.groupBy("key")
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .drop("parts")
    )
    members = stored(members.hint("merge").join(mixed, "key"), "mixed_segments")
    # Members outside the key's largest component against all others, each pair once.
    left = members.filter("component != main").select("key", F.col("fp").alias("a"), F.col("component").alias("ca"))
    right = members.select("key", F.col("fp").alias("b"), F.col("component").alias("cb"), "main")
    across = (
        left.hint("merge").join(right, "key")
        .filter((F.col("cb") == F.col("main")) | (F.col("ca") < F.col("cb")))
        .filter(_near("a", "b", max_distance))
        .select("a", "b")
        .distinct()
    )
    return component_roots(stars.unionByName(across))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """fingerprint (16 hex digits), component_id and component per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of ``max_distance``
    bits or fewer reach, the row's own included; ``component`` is the
    smallest fingerprint so reached.  NULL and empty texts have fingerprint
    zero and link like any other.  Rows without a doc_id take part too; where
    a component has no other rows, its component_id is NULL.  Other columns
    are kept, but for the text and those with the names of results.
    """
    docs = docs.drop("fp", "fingerprint", "component", "component_id")
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    fps = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("doc")), "distinct_fingerprints")
    found = fingerprint_components(fps.select("fp"), max_distance)
    linked = fps.join(found, F.col("fp") == F.col("node"), "left").select(
        "fp", "doc", F.coalesce("component", "fp").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("doc").alias("component_id"))
    classes = stored(linked.join(smallest, "component").select("fp", "component_id", "component"), "fingerprint_classes")
    return rows.join(classes, "fp").select(
        *docs.drop("text").columns, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "component"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of ``docs`` per component: that with the smallest doc_id, the smallest checksum among equals."""
    keyed = docs.withColumn("_key", F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), "text")))
    found = near_duplicates(keyed.select("doc_id", "text", "_key"), shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_key"))
    kept = found.groupBy("component").agg(first.alias("first")).select("first._key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and group those within 3 bits of each other, directly or through others."""
    return near_duplicates(read_corpus(spark, data_dir).select("doc_id", "text")).drop("component")
