"""Language-model scores from a log-frequency Bloom filter of word pairs.

The filter stores no pairs and no counts.  A count is rounded to a level on a
logarithmic scale, and its key is put in once for every level up to its own;
probing level after level until one is missing gives the rounded count back.
So a model of millions of pairs takes a few bytes for each and fits in every
task's memory.

Every pair seen ``LEAST`` times or more is put in, whatever the corpus's size
and however rare its words, so the filter grows with the corpus.  Beside the
pairs it holds, for each word, how often it occurs, how often it comes before
another word in a stored pair, and how many different words follow it there.
Words and pairs are known by hashes, which needs no list of all words.

A word's probability after another one is smoothed by the number of different
followers: the more a word has, the more likely is a new one, and the more
counts the word's own frequency.

``base_score`` needs exact counts of single words.  Those of the frequent words,
at most 1 / ``HEAD_SHARE``, travel with the filter; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import distinct_words, lower_ascii, read_corpus, size_slices, split_words, tidy
from ratekit.session import stored

#: Stands for a text's end; no word can hold a line break.
END = "\n"
HEAD_SHARE = 1e-6
#: Occurrences from which a pair is stored: one alone says little about what follows a word.
LEAST = 2
#: Levels grow by this factor.
BASE = 1.5
BLOCK_BITS, PROBES, BITS_PER_KEY = 1 << 16, 4, 14
#: Blocks that a task fills together.
PART = 128
#: Characters of text that are counted, and that are scored, at once: many share their words and pairs.
COUNTED_CHARS, SCORED_CHARS = 4_000_000, 2_000_000
#: What a word's keys in the filter stand for: its count, its count before stored followers, their number.
COUNT, BEFORE, FOLLOWERS = 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85, 0x27BB2EE687B0B0FD


def tokens(text: str | None) -> list[str]:
    """Words with A-Z in lower case, then the end."""
    return [*split_words(lower_ascii(text)), END] if text else [END]


def word_ids(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(words, object), categorize=False).view(np.int64)


def slices(texts: pa.StringArray, max_chars: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of ``texts`` of about ``max_chars`` characters, one text at least."""
    return size_slices(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), max_chars)


def numbered_tokens(texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct tokens of ``texts``, the end first; each token's place among them; how many each text has.

    The places begin with an end, so that every token has one before it.  Words
    are split by Arrow, as ``tokens`` does it, without an object for each.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # Splitting makes one empty word of an empty text, but none of NULL.
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    words, place, sizes = distinct_words(split)
    places = np.insert(place.astype(np.int64) + 1, np.append(0, np.cumsum(sizes)), 0)
    return [END, *words], places, sizes.astype(np.int64) + 1


def pair_ids(pairs: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The left word's hash and the pair's, for pairs of places in ``ids`` (the left one in the upper half)."""
    first, second = ids[pairs >> 32], ids[pairs & 0xFFFFFFFF]
    return first, _mixed(_mixed(first.view(np.uint64)) + second.view(np.uint64)).view(np.int64)


def word_and_pair_counts(docs: DataFrame) -> DataFrame:
    """(word, id, pair, n) over all texts of ``docs``, from one pass.

    A row with a ``word`` counts that word, ends included; ``id`` is its hash.
    A row without one counts a pair of adjacent words, seen ``LEAST`` times or
    more: ``id`` is the hash of the left word and ``pair`` that of both.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts, COUNTED_CHARS):
                words, at, _ = numbered_tokens(texts.slice(a, b - a))
                ids, n_words = word_ids(words), np.bincount(at)
                n_words[0] -= 1
                # An end after an end is an empty text, not a pair.
                pairs, n = np.unique(at[:-1] << 32 | at[1:], return_counts=True)
                pairs, n = pairs[pairs > 0], n[pairs > 0]
                first, pairs = pair_ids(pairs, ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.chunked_array([pa.array(words, pa.string()), pa.nulls(len(n), pa.string())]).combine_chunks(),
                        pa.array(np.append(ids, first)),
                        pa.chunked_array([pa.nulls(len(words), pa.int64()), pa.array(pairs)]).combine_chunks(),
                        pa.array(np.append(n_words, n)),
                    ],
                    ["word", "id", "pair", "n"],
                )

    counted = docs.select("text").mapInArrow(tidy(count), "word string, id long, pair long, n long")
    summed = counted.groupBy("word", "id", "pair").agg(F.sum("n").alias("n"))
    return summed.filter(F.col("word").isNotNull() | (F.col("n") >= LEAST))


def level_of(n: Column, least: float) -> Column:
    """The level of a count: 1 at ``least``, one more for every factor of ``BASE``."""
    return (F.floor(F.log(n / F.lit(float(least))) / F.log(F.lit(BASE)) + 1e-9) + 1).cast("int")


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


def level_hashes(keys: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    """A hash of each key and level, which has the places of all their bits."""
    return _mixed(keys.view(np.uint64) + np.asarray(levels, np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def bit_place(hashed: np.ndarray, probe: int) -> np.ndarray:
    """The place of one of a key's bits in the key's block."""
    return (hashed >> np.uint64(16 * probe) & np.uint64(BLOCK_BITS - 1)).astype(np.int64)


class FrequencyFilter:
    """Rounded counts of hashed keys; ``bits`` has one row of bytes per block."""

    def __init__(self, bits: np.ndarray, least: float) -> None:
        self.bits, self.least = bits, least

    def holding(self, keys: np.ndarray, level: int) -> np.ndarray:
        """The indices of the keys that are stored for ``level``.  A key is given up at its first missing bit."""
        block, hashed, found = keys % len(self.bits) * (BLOCK_BITS // 8), level_hashes(keys, level), np.arange(len(keys))
        flat = self.bits.reshape(-1)
        for probe in range(PROBES):
            place = bit_place(hashed[found], probe)
            found = found[(flat[block[found] + (place >> 3)] >> (place & 7).astype(np.uint8) & 1).view(bool)]
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The rounded count of each key, 0 for those not stored."""
        levels, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(left := left[self.holding(keys[left], level)]):
            levels[left], level = level, level + 1
        return np.where(levels > 0, self.least * BASE ** (levels - 1.0), 0.0)


def build_filter(keys: DataFrame, least: float) -> FrequencyFilter:
    """Put ``keys`` (key, level) into a filter.

    A key's levels share a block, so each key is shuffled once, to the task that
    fills its part of the filter.
    """
    entries = keys.agg(F.sum("level")).first()[0] or 0
    blocks = max(1, -(-entries * BITS_PER_KEY // BLOCK_BITS))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            levels = batch["level"].to_numpy(np.int64)
            key = np.repeat(batch["key"].to_numpy(np.int64), levels)
            level = np.arange(1, len(key) + 1) - np.repeat(np.cumsum(levels) - levels, levels)
            block, hashed = key % blocks, level_hashes(key, level)
            places = np.stack([bit_place(hashed, probe) for probe in range(PROBES)])
            for part in np.unique(block // PART).tolist():
                bits = parts.setdefault(part, np.zeros(PART * BLOCK_BITS, bool))
                own = block // PART == part
                bits[(block[own] - part * PART) * BLOCK_BITS + places[:, own]] = True
        for part, bits in parts.items():
            yield pd.DataFrame({"part": [part], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    part = F.floor(F.pmod(F.col("key"), F.lit(blocks)) / PART)
    filled = keys.repartition(-(-blocks // PART), part).mapInPandas(tidy(fill), "part long, bits binary")
    bits = np.zeros((-(-blocks // PART) * PART, BLOCK_BITS // 8), np.uint8)
    for row in stored(filled, "filter_parts").toLocalIterator():
        bits[row.part * PART : (row.part + 1) * PART] = np.frombuffer(row.bits, np.uint8).reshape(PART, -1)
    return FrequencyFilter(bits[:blocks], least)


def word_figures(stored_counts: FrequencyFilter, ids: np.ndarray) -> np.ndarray:
    """Three rows for words with these hashes: count, count before stored followers, number of those."""
    return np.stack([stored_counts.counts(ids ^ kind) for kind in (COUNT, BEFORE, FOLLOWERS)])


@dataclass
class PairModel:
    """What scoring needs in every task, besides the exact counts of rare words.

    ``number`` has the frequent words' places in ``counts`` and ``figures``, from 1;
    0 is any other word.  ``figures`` are what the filter holds of these words: they
    make up most of every text and have the most levels to probe.
    """

    number: dict[str, int]
    counts: np.ndarray
    figures: np.ndarray
    filter: FrequencyFilter
    train_tokens: int
    vocabulary: int

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words seen ``counts`` times, with one added."""
        return (counts + 1.0) / (self.train_tokens + self.vocabulary + 1.0)

    def score(self, texts: pa.StringArray) -> tuple[np.ndarray | pa.Array, ...]:
        """Per text the number of tokens, that of frequent words, their base score, the model score and the rare words."""
        words, at, sizes = numbered_tokens(texts)
        left, right, owner, ids = at[:-1], at[1:], np.repeat(np.arange(len(texts)), sizes), word_ids(words)
        pairs, place = np.unique(left << 32 | right, return_inverse=True)
        seen = self.filter.counts(pair_ids(pairs, ids)[1])[place]
        head = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        figures, others = self.figures[:, head], np.flatnonzero(head == 0)
        figures[:, others] = word_figures(self.filter, ids[others])
        count, before, followers = figures
        # A word without stored pairs says nothing about the next one.
        followers = np.maximum(followers, 1.0)
        mixed = (seen + followers[left] * self.single(count)[right]) / (before + followers)[left]
        base = np.where(head > 0, np.log10(self.single(self.counts[head])), 0.0)[right]
        total = lambda x: np.bincount(owner, x, len(texts))
        known = head[right] > 0
        offsets = np.append(0, np.cumsum(~known)[np.cumsum(sizes) - 1]).astype(np.int32)
        rare = pa.ListArray.from_arrays(offsets, pa.array(words, pa.string()).take(pa.array(right[~known])))
        return sizes, total(known).astype(np.int64), total(base), total(np.log10(mixed)), rare


def learn_model(counted: DataFrame) -> PairModel:
    """The model of the texts whose ``word_and_pair_counts`` are given."""
    words, pairs = counted.filter(F.col("word").isNotNull()), counted.filter(F.col("word").isNull())
    total, size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.filter((F.col("n") >= total * HEAD_SHARE) & (F.col("n") >= 2)).select("word", "n").toPandas()
    before = pairs.groupBy("id").agg(F.sum("n").alias("n"), F.count("*").alias("followers"))

    def keys(rows: DataFrame, key: Column, n: str = "n") -> DataFrame:
        return rows.filter(F.col(n) >= LEAST).select(key.alias("key"), level_of(F.col(n), LEAST).alias("level"))

    of_word = lambda kind: F.col("id").bitwiseXOR(F.lit(kind))
    everything = (
        keys(pairs, F.col("pair")).unionByName(keys(words, of_word(COUNT)))
        .unionByName(keys(before, of_word(BEFORE))).unionByName(keys(before, of_word(FOLLOWERS), "followers"))
    )
    number = {w: i for i, w in enumerate(frequent["word"], 1)}
    counts = np.append(0, frequent["n"].to_numpy(np.int64))
    found = build_filter(everything, LEAST)
    figures = word_figures(found, word_ids([END, *number]))
    return PairModel(number, counts, figures, found, int(total), int(size))


SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<string>"


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    ``base_score`` counts single words with one added; ``score`` mixes it with
    the words seen after each word.  A NULL or empty text is an end alone.
    Repeated rows are scored one by one; without training texts every word
    is as unlikely as any other.
    """
    counted = stored(word_and_pair_counts(training), "word_and_pair_counts")
    model = learn_model(counted)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts, SCORED_CHARS):
                scored = shared.value.score(texts.slice(a, b - a))
                columns = [batch.column("doc_id").slice(a, b - a), *map(pa.array, scored)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORED.split(", ")])

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    parts = columns.mapInArrow(tidy(score), SCORED).withColumn("row", F.monotonically_increasing_id())
    parts = stored(parts, "frequent_word_scores")
    rare = parts.select("row", F.explode("rare").alias("word"))
    known = counted.filter(F.col("word").isNotNull()).select("word", F.col("n").alias("c"))
    single = (F.coalesce("c", F.lit(0)) + 1) / F.lit(float(model.train_tokens + model.vocabulary + 1))
    added = rare.join(known, "word", "left").groupBy("row").agg(
        F.count_if(F.col("c") > 0).alias("known"), F.sum(F.log10(single)).alias("log")
    )
    return parts.join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("log", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them; ``held_out`` marks the others."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_texts(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
