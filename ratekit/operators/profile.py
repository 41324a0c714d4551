"""Table profiling operators: head, tail, types, NULL counts, duplicates, distinct counts.

Each returns a DataFrame rather than printing.  NULL counts need no shuffle.
Exact repeats are looked for among short digests of the rows; whole rows are
compared only where a digest occurs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.session import stored

#: Up to so many digests that occur again go to every task (some 100 MB); more are met by a shuffled join.
MOST_SHARED_DIGESTS = 4_000_000


def total_order(df: DataFrame, first: str | None = None) -> list[Column]:
    """Ascending, NULLs-first order over ``first`` then every other column in stored order."""
    cols = ([first] if first else []) + [c for c in df.columns if c != first]
    return [F.col(f"`{c}`").asc_nulls_first() for c in cols]


def _reverse(df: DataFrame, first: str | None) -> list[Column]:
    """The total order reversed: descending, NULLs last."""
    cols = ([first] if first else []) + [c for c in df.columns if c != first]
    return [F.col(f"`{c}`").desc_nulls_last() for c in cols]


def profile_head(df: DataFrame, n: int = 5, first: str | None = None) -> DataFrame:
    """First ``n`` rows under the total order, with their 1-based ``row_number``.

    ``orderBy`` + ``limit`` plans as a per-task top-k, so only ``n`` rows per
    task reach the final merge.
    """
    order = total_order(df, first)
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def profile_tail(df: DataFrame, n: int = 5, first: str | None = None) -> DataFrame:
    """Last ``n`` rows under the total order, numbered 1..n in ascending order."""
    order = total_order(df, first)
    bottom = df.orderBy(*_reverse(df, first)).limit(n)
    return bottom.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def column_types(df: DataFrame) -> list[tuple[int, str, str]]:
    """(1-based position, stored name, lower-case SQL type name) per column, from the schema."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def row_copies(df: DataFrame) -> DataFrame:
    """Each distinct row (NULL equal to NULL) with its number of ``copies``."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("copies"))


def _by_digest(df: DataFrame, most_shared: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose digest no other row has, and all others (equal rows are among these)."""
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    counted = df.select(digest.alias("_digest")).groupBy("_digest").agg(F.count("*").alias("n"))
    again = stored(counted.filter("n > 1").select("_digest"), "repeated_digests")
    if again.count() <= most_shared:
        again = F.broadcast(again)
    rows = df.withColumn("_digest", digest)
    return tuple(rows.join(again, "_digest", how).drop("_digest") for how in ("left_anti", "left_semi"))


def repeated_rows(df: DataFrame, most_shared: int = MOST_SHARED_DIGESTS) -> DataFrame:
    """Every distinct row that occurs two or more times, with its ``copies``."""
    _, others = _by_digest(df, most_shared)
    return row_copies(others).filter(F.col("copies") >= 2)


def without_repeats(df: DataFrame, most_shared: int = MOST_SHARED_DIGESTS) -> DataFrame:
    """The table with exact repeated rows removed (one row kept per set of equal rows)."""
    single, others = _by_digest(df, most_shared)
    return single.unionByName(others.distinct())


def null_and_duplicate_counts(
    df: DataFrame, table_name: str, missing_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """One row per column: table, position, name, type, NULL count and the table's duplicate count.

    Only NULL counts as missing unless ``missing_tokens`` names text values (such as 'NA') to
    count as missing too.
    """

    def missing(c: str):
        col = F.col(f"`{c}`")
        return col.isNull() | col.cast("string").isin(*missing_tokens) if missing_tokens else col.isNull()

    # Equal rows share two hashes of 64 bits and what they miss, so one pass over the table counts both.
    columns = [F.col(f"`{c}`") for c in df.columns]
    hashes = [F.xxhash64(F.lit(i), *columns, *(c.isNull() for c in columns)).alias(f"hash_{i}") for i in (0, 1)]
    rows = (
        df.select(*hashes, F.array(*(missing(c) for c in df.columns)).alias("missing"))
        .groupBy("hash_0", "hash_1", "missing").agg(F.count("*").alias("copies"))
    )

    def total(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("bigint")

    counts = rows.agg(
        total(F.col("copies") - 1).alias("duplicate_rows"),
        *(total(F.when(F.col("missing")[i], F.col("copies"))).alias(f"null_{i}") for i in range(len(columns))),
    )
    entries = [
        F.struct(
            F.lit(pos).cast("int").alias("column_position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.col(f"null_{pos - 1}").alias("null_count"),
        )
        for pos, name, dtype in column_types(df)
    ]
    return counts.select("duplicate_rows", F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_position",
        "e.column_name",
        "e.data_type",
        "e.null_count",
        "duplicate_rows",
    )


def approx_distinct_columns(df: DataFrame, table_name: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values per column from HLL sketches, in one pass over the table.

    Values are compared as text, each behind a fixed character, as the sketch
    skips empty text; small counts are exact (the sketch keeps
    individual hashes until it fills).
    """
    aggs = [
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), lg_config_k)),
            F.lit(0),
        )
        .cast("double")
        .alias(f"d_{i}")
        for i, c in enumerate(df.columns)
    ]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").alias("distinct_estimate"))
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.distinct_estimate"
    )
