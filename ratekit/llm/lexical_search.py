"""Ranked lexical search: the documents that score highest for each query text, found exactly with ball trees.

A document is a sparse vector of term impacts, a query one of term weights, and
the score is their inner product, in whole numbers throughout.  Documents are
dealt into trees of near vectors.  Each subtree keeps its centroid, its radius
and the highest impact of each term; these bound the score of every document
below it, with the square roots rounded up.  A query opens subtrees best bound
first and ends when no bound reaches its last place, so nothing is missed.

Every task searches its own documents and keeps one short list per query; the
lists then meet in two steps.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from heapq import heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.llm.corpus import read_corpus, size_slices
from ratekit.session import stored

# ---------------------------------------------------------------- terms and weights

#: Terms are runs of letters, digits and all characters beyond ASCII; capitals A-Z count as small letters.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, in UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold: rare terms count more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Impact of a term found ``counts`` times in a text of ``lengths`` terms: it saturates, sooner in short texts."""
    relative = 75 + 25 * lengths * documents // total
    return 1_000_000_000 * counts // (1000 * counts + 12 * relative)


# ---------------------------------------------------------------- the tree


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``starts`` to ``starts + sizes``, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BallTree:
    """Sparse vectors, given as ``sizes`` per row and the rows' ``terms`` and ``values``, in a tree of near ones."""

    LEAF = 32

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        self.used, terms = np.unique(terms, return_inverse=True)
        starts, squares = np.cumsum(sizes) - sizes, np.add.reduceat(values.astype(float) ** 2, np.cumsum(sizes) - sizes)
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, np.ndarray] = {}
        radii, about = [], []
        waiting = [(np.arange(len(sizes)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            node = len(self.children)
            self.children.append(None)
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            at, own = _ranges(starts[rows], sizes[rows]), sizes[rows]
            t, x, firsts = terms[at], values[at], np.cumsum(own) - own
            # The centroid keeps to whole numbers, so that only the radius is ever rounded.
            centre = np.rint(np.bincount(t, x, len(self.used)) / len(rows))
            top = np.zeros(len(self.used))
            np.maximum.at(top, t, x)
            held = np.flatnonzero(top)
            apart = squares[rows] - 2 * np.add.reduceat(x * centre[t], firsts) + (centre**2).sum()
            radii.append(math.sqrt(max(float(apart.max()), 0.0)))
            about.append((held, np.full(len(held), node), centre[held], top[held]))
            if len(rows) <= self.LEAF:
                self.leaves[node] = rows
                continue
            # Halve the rows along the line from the outermost vector to the one farthest from it.
            towards = self._dense(terms, values, starts, sizes, rows[apart.argmax()])
            far = squares[rows] - 2 * np.add.reduceat(x * towards[t], firsts)
            towards -= self._dense(terms, values, starts, sizes, rows[far.argmax()])
            order = np.argsort(np.add.reduceat(x * towards[t], firsts), kind="stable")
            waiting += [(rows[half], node) for half in np.array_split(order, 2)]
        self.radii = np.array(radii)
        term, node, centre, top = map(np.concatenate, zip(*about))
        order = np.argsort(term, kind="stable")
        self.node, self.centre, self.top = node[order], centre[order], top[order]
        self.lists = np.searchsorted(term[order], np.arange(len(self.used) + 1))
        self._lay_out(starts, sizes, terms, values)

    def _dense(self, terms, values, starts, sizes, row) -> np.ndarray:
        vector, at = np.zeros(len(self.used)), slice(starts[row], starts[row] + sizes[row])
        vector[terms[at]] = values[at]
        return vector

    def _lay_out(self, starts, sizes, terms, values) -> None:
        """Put each leaf's vectors side by side."""
        self.blocks = {}
        for node, rows in self.leaves.items():
            at, own = _ranges(starts[rows], sizes[rows]), sizes[rows]
            self.blocks[node] = rows, terms[at], values[at], np.cumsum(own) - own

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each subtree, a score that no vector in it exceeds; ``terms`` are places in ``used``."""
        sizes = self.lists[terms + 1] - self.lists[terms]
        at = _ranges(self.lists[terms], sizes)
        node, w = self.node[at], np.repeat(weights, sizes).astype(float)
        nodes = len(self.children)
        highest = np.bincount(node, w * self.top[at], nodes)
        centre, norm = np.bincount(node, w * self.centre[at], nodes), np.sqrt(np.bincount(node, w * w, nodes))
        return np.minimum(highest, centre + norm * self.radii * (1 + 1e-9) + 1)

    def search(self, terms: np.ndarray, weights: np.ndarray, places: "Places", names: list) -> int:
        """Enter this tree's vectors into ``places``; ``names`` are the rows' names.  Returns the leaves opened."""
        at = np.minimum(np.searchsorted(self.used, terms), len(self.used) - 1)
        here = self.used[at] == terms
        at, weights = at[here], weights[here]
        query = np.zeros(len(self.used), np.int64)
        query[at] = weights
        bounds, opened = self.bounds(at, weights).tolist(), 0
        agenda = [(-bounds[0], 0)]
        while agenda and -agenda[0][0] >= places.least:
            _, node = heappop(agenda)
            if node in self.blocks:
                rows, t, x, firsts = self.blocks[node]
                scores, opened = np.add.reduceat(query[t] * x, firsts), opened + 1
                found = np.flatnonzero(scores >= places.least)
                places.enter(scores[found].tolist(), [names[r] for r in rows[found].tolist()])
            else:
                for child in self.children[node]:
                    if bounds[child] >= places.least:
                        heappush(agenda, (-bounds[child], child))
        return opened


@dataclass
class Places:
    """The best scores so far of one query: highest first, equal ones by name, NULL names last."""

    size: int
    best: list = field(default_factory=list)
    least: int = 1

    def enter(self, scores: list[int], names: list) -> None:
        if scores:
            new = [(-score, name is None, name or 0) for score, name in zip(scores, names)]
            self.best = sorted(self.best + new)[: self.size]
            if len(self.best) == self.size:
                self.least = max(1, -self.best[-1][0])


# ---------------------------------------------------------------- the operator

VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def _query_blocks(queries: DataFrame, most_bytes: int) -> Iterator[list[tuple]]:
    """The distinct queries, some ``most_bytes`` at a time, as (item_id, counted terms)."""
    block, size = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        terms = Counter(split_terms(row.text))
        cost = sum(map(len, terms))
        if block and size + cost > most_bytes:
            yield block
            block, size = [], 0
        block.append((row.item_id, terms))
        size += cost
    if block:
        yield block


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Length of every document in terms, and how often it holds each term of ``vocabulary`` (``VECTORS``)."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            column = batch.column("text")
            for a, b in size_slices(pc.fill_null(pc.binary_length(column), 0).to_pylist(), 4_000_000):
                split = [split_terms(t) for t in column.slice(a, b - a).to_pylist()]
                lengths = np.array([len(terms) for terms in split], np.int64)
                found = np.fromiter((n for terms in split for n in map(number, terms, repeat(-1))), np.int64, lengths.sum())
                keys = (np.repeat(np.arange(len(split)), lengths) << 32 | found)[found >= 0]
                keys, counts = np.unique(keys, return_counts=True)
                offsets = np.searchsorted(keys, np.arange(len(split) + 1) << 32).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(lengths),
                        pa.ListArray.from_arrays(offsets, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, VECTORS)


def _search_block(docs: DataFrame, block: list[tuple], places: int, tree_values: int) -> DataFrame:
    """item_id, query (its number in ``block``), doc_id and score of each task's best documents."""
    spark = docs.sparkSession
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    vectors = stored(term_vectors(docs, vocabulary), "term_vectors")
    documents, total = vectors.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weight = {term: term_weight(documents, holding[n]) for term, n in vocabulary.items() if n in holding}
    queries = []
    for _, terms in block:
        held = sorted((vocabulary[t], weight[t] * count) for t, count in terms.items() if weight.get(t))
        queries.append(np.array(held, np.int64).reshape(-1, 2).T)
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Places(places) for _ in shared.value]

        def plant(part: pa.Table) -> None:
            lists = part.column("terms").combine_chunks(), part.column("counts").combine_chunks()
            terms, counts = (np.asarray(column.flatten()).astype(np.int64) for column in lists)
            sizes = np.asarray(pc.list_value_length(lists[0])).astype(np.int64)
            lengths = np.repeat(part.column("n").to_numpy(), sizes)
            tree = BallTree(sizes, terms, impacts(counts, lengths, documents, total))
            names = part.column("doc_id").to_pylist()
            for (of_query, weights), best in zip(shared.value, found):
                if len(of_query):
                    tree.search(of_query, weights, best, names)

        waiting, size = [], 0
        for batch in batches:
            sizes = pc.list_value_length(batch.column("terms")).to_pylist()
            for a, b in size_slices(sizes, tree_values):
                part = batch.slice(a, b - a)
                if waiting and size + sum(sizes[a:b]) > tree_values:
                    plant(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
                waiting.append(part)
                size += sum(sizes[a:b])
        if waiting:
            plant(pa.Table.from_batches(waiting))
        rows = [(q, None if none else name, -score) for q, best in enumerate(found) for score, none, name in best.best]
        query, doc_id, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())],
            ["query", "doc_id", "score"],
        )

    best = vectors.filter(F.size("terms") > 0).mapInArrow(search, "query int, doc_id long, score long")
    names = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], "query int, item_id long")
    # Lists of many tasks first meet in parts, so that no task reads all lists of a query.
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= places)
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(
    docs: DataFrame, queries: DataFrame, places: int = 20, query_bytes: int = 2_000_000, tree_values: int = 1_000_000
) -> DataFrame:
    """The ``places`` best documents for each row of ``queries`` (item_id, text): item_id, rank, doc_id and score.

    Only scores above 0 count; equal scores rank by ascending doc_id, NULL
    last.  Documents without a term (NULL and empty texts) are never found and
    don't count as documents; repeated rows each count as one.  Repeated query
    rows are one query; rows that share an item_id but not the text are ranked
    apart.  Queries are taken ``query_bytes`` of terms at a time, so what goes to
    every task is bounded; ``tree_values`` bounds the vectors in one tree.
    """
    found = [_search_block(docs, block, places, tree_values) for block in _query_blocks(queries, query_bytes)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item by their terms."""
    return search_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


# Reference SQL (DuckDB) over the tables documents and benchmark, by scoring every document for every item.
BENCHMARK_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
lengths AS (SELECT doc_id, len(terms)::BIGINT AS n FROM words WHERE len(terms) > 0),
corpus AS (SELECT count(*)::BIGINT AS documents, sum(n)::BIGINT AS total FROM lengths),
found AS (SELECT doc_id, term, count(*)::BIGINT AS tf
          FROM (SELECT doc_id, unnest(terms) AS term FROM words) GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
            FROM found, corpus GROUP BY term, documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (
  SELECT item_id, doc_id,
         sum(weight * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // total))))::BIGINT AS score
  FROM asked JOIN found USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
