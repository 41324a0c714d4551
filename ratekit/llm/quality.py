"""Quality rules: fixed limits on repetition, then robust outliers of a text's statistics.

What is usual differs by language and source, so each pair has its own
centre and spread of the transformed statistics.  They are minimum-covariance-
determinant estimates: from a robust start, the half of the texts nearest to
the centre (by Mahalanobis distance) gives the next centre and covariance,
which never raises the covariance's determinant, until it falls no further.
A pair with few texts borrows from its language's estimate.  Texts far
outside their pair's spread are rejected.

Every step is one grouped sum over all texts' statistics; a group of a third
of all rows is combined before the shuffle like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import read_corpus, split_words
from ratekit.session import stored

SYMBOLS = re.compile(r"[#*$%&|<>]")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str | None, window: int = 3) -> tuple[int, ...]:
    """``COUNTS`` of a text: words, their characters, symbols, lines with a word that repeat an earlier
    one, and words inside windows of ``window`` words that occur more than once."""
    words = split_words(text or "")
    if not words:
        return 0, 0, len(SYMBOLS.findall(text or "")), 0, 0
    lines = [x for x in text.split("\n") if x and split_words(x)] if "\n" in text else [text]
    repeated = 0
    if len(words) > window:
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        runs = ids[: len(ids) - window + 1]
        for i in range(1, window):
            # Ranks keep the packed pairs small, whatever the window's size.
            runs = np.unique(runs * len(number) + ids[i : len(ids) - window + 1 + i], return_inverse=True)[1]
        starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + window, -1)
        repeated = int((np.cumsum(edges)[:-1] > 0).sum())
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated


def count_texts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the ``COUNTS`` of every row of ``docs``; a NULL text has no words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.array([text_counts(t or None) for t in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            yield batch[["doc_id", "lang", "source"]].assign(**dict(zip(COUNTS, counts.T)))

    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInPandas(count, schema)


def transformed() -> list[Column]:
    """The statistics whose joint spread is estimated, on scales where usual texts lie evenly.

    Each is a rate: a text is never unusual for its length alone.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        F.sqrt(F.col("n_symbols") / n),
        F.sqrt(F.col("n_dup_lines") / n),
        F.sqrt(F.col("n_repeat_words") / n),
    ]


#: Variance added to each statistic, so that small differences in one that hardly varies in a group don't reject.
#: For repeated words it lets a phrase said twice in a short text pass, but not a third of a text or more.
FLOOR = (0.002, 0.002, 0.002, 0.004)
DIMENSIONS = len(FLOOR)
#: The covariance of the nearest half of normally spread points, in four dimensions, is smaller by this factor.
HALF_TO_WHOLE = 2.11
#: A small group is judged as if this many usual texts of its language were among it: for its centre, its spread.
CENTRE_PRIOR, SPREAD_PRIOR = 2, 20

ESTIMATES = (
    "grp string, n long, centre array<double>, covariance array<double>, inverse array<double>, log_det double, before double"
)


def _starts(quartiles: pd.DataFrame) -> pd.DataFrame:
    """Medians as centres, and spreads from the quartiles of each statistic by itself."""
    rows = []
    for grp, n, *each in quartiles.itertuples(index=False):
        low, centre, high = np.array([np.asarray(q, float) for q in each]).T
        covariance = np.diag(((high - low) / 1.349) ** 2)
        rows.append((grp, n, centre, covariance.ravel(), np.linalg.inv(covariance + np.diag(FLOOR)).ravel(), np.inf, np.inf))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in ESTIMATES.split(", ")])


def _estimates(sums: pd.DataFrame) -> pd.DataFrame:
    """``ESTIMATES`` from grouped sums and products."""
    rows = []
    for grp, n, before, *rest in sums.itertuples(index=False):
        rest = np.array(rest, float)
        centre = rest[:DIMENSIONS] / n
        covariance = np.zeros((DIMENSIONS, DIMENSIONS))
        covariance[np.triu_indices(DIMENSIONS)] = rest[DIMENSIONS:] / n
        covariance = np.triu(covariance) + np.triu(covariance, 1).T - np.outer(centre, centre)
        widened = covariance + np.diag(FLOOR)
        rows.append((grp, n, centre, covariance.ravel(), np.linalg.inv(widened).ravel(), np.linalg.slogdet(widened)[1], before))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in ESTIMATES.split(", ")])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    d = [F.col("x")[i] - F.col("centre")[i] for i in range(DIMENSIONS)]
    terms = [d[i] * d[j] * F.col("inverse")[i * DIMENSIONS + j] for i in range(DIMENSIONS) for j in range(DIMENSIONS)]
    return sum(terms[1:], terms[0])


def robust_spread(points: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Minimum-covariance-determinant estimate (``ESTIMATES``) per ``grp`` of ``points`` (grp, x).

    Each group steps on until the logarithm of its own determinant falls by
    ``tolerance`` or less, whatever the others do.  ``FLOOR`` bounds it from
    below, so every group gets there.

    What a step learns per group is written as a small table of its own: the
    planner then knows its size, and sends it to the points while it is
    small, so the points of a large group never meet in one task.
    """
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
    sums = [F.sum(F.col("x")[i]) for i in range(DIMENSIONS)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
    named = [s.alias(f"s{i}") for i, s in enumerate(sums)]
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(DIMENSIONS)]
    starts = points.groupBy("grp").agg(F.count("*").alias("n"), *quartiles)
    current = stored(starts.mapInPandas(lambda batches: map(_starts, batches), ESTIMATES), "spread_starts")
    settled = current.limit(0)
    while not current.isEmpty():
        placed = points.join(current, "grp").select("grp", "x", "log_det", _distance().alias("distance"))
        half = stored(placed.groupBy("grp").agg(F.percentile_approx("distance", 0.5, 10_000).alias("half")), "spread_halves")
        near = placed.join(half, "grp").filter("distance <= half")
        found = near.groupBy("grp").agg(F.count("*").alias("n"), F.max("log_det").alias("before"), *named)
        found = stored(found.mapInPandas(lambda batches: map(_estimates, batches), ESTIMATES), "spread")
        falls = F.col("before") - F.col("log_det") > tolerance
        settled, current = settled.unionByName(found.filter(~falls)), found.filter(falls)
    return settled


def _drawn(pairs: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of each pair, drawn towards its language's the more the smaller the pair is."""
    rows = []
    for pair, n, centre, covariance, usual_centre, usual_covariance in pairs.itertuples(index=False):
        own = n / (n + CENTRE_PRIOR)
        middle = own * np.asarray(centre) + (1 - own) * np.asarray(usual_centre)
        own = n / (n + SPREAD_PRIOR)
        spread = HALF_TO_WHOLE * (own * np.asarray(covariance) + (1 - own) * np.asarray(usual_covariance))
        rows.append((pair, middle, np.linalg.inv(spread.reshape(DIMENSIONS, DIMENSIONS) + np.diag(FLOOR)).ravel()))
    return pd.DataFrame(rows, columns=["pair", "centre", "inverse"])


def reject_outliers(counts: DataFrame, chance: float = 1e-9) -> DataFrame:
    """``counts`` (from ``count_texts``) with ``distance`` and ``outlier`` per row.

    A row is an outlier if the share of usual texts as far from the centre of
    its language and source is below ``chance``.  Every such pair has an
    estimate of its own, drawn towards its language's by a weight that fades
    as the pair grows.  NULL languages and sources are values like any other.
    """
    key = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    rows = stored(
        counts.select("*", key("lang", "source").alias("pair"), key("lang").alias("language"), F.array(*transformed()).alias("x")),
        "text_statistics",
    )
    estimates = robust_spread(rows.select(F.explode(F.array("pair", "language")).alias("grp"), "x"))
    usual = estimates.select(
        F.col("grp").alias("language"), F.col("centre").alias("usual_centre"), F.col("covariance").alias("usual_covariance")
    )
    drawn = (
        rows.select("pair", "language").distinct()
        .join(estimates.withColumnRenamed("grp", "pair"), "pair").join(usual, "language")
        .select("pair", "n", "centre", "covariance", "usual_centre", "usual_covariance")
        .mapInPandas(lambda batches: map(_drawn, batches), "pair string, centre array<double>, inverse array<double>")
    )
    placed = rows.join(stored(drawn, "pair_spread"), "pair").withColumn("distance", _distance())
    return placed.select(*counts.columns, "distance", (F.col("distance") > _chi_square(1 - chance)).alias("outlier"))


def _chi_square(p: float, k: int = DIMENSIONS) -> float:
    """Quantile of the chi-square distribution (Wilson-Hilferty)."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(p) * (2 / (9 * k)) ** 0.5) ** 3


def quality_verdicts(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Counts and verdict per row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated windows.  Only texts that
    pass take part in the estimates; ``kept`` is false for the failed and for outliers.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = stored(count_texts(docs).withColumn("base_failed", failed), "text_counts")
    columns = ["doc_id", *COUNTS, "base_failed"]
    passed = reject_outliers(counts.filter("not base_failed")).select(*columns, (~F.col("outlier")).alias("kept"))
    return passed.unionByName(counts.filter("base_failed").select(*columns, F.lit(False).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the repetition limits and their language and source's usual statistics."""
    return quality_verdicts(read_corpus(spark, data_dir))
