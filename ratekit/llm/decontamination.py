"""Benchmark decontamination: passages within a small edit distance of a benchmark item.

Edits are counted in words.  A document's windows of an item's size are
compared with the items through the CGK embedding: a random walk copies a
word and moves on in its input or stays, as a random bit per step and word
says, so two sequences a few edits apart become strings of the same length
that differ in few places.  Samples of those places serve as hash keys;
enough walks find a window with the target recall.  A passage with words
inserted or deleted is longer or shorter than the item, so a window is only
the place to look at: the exact edit distance of the best passage around it,
wherever that begins and ends, decides about every pair found.

The longer a sequence and the more edits it allows, the less of a walk agrees.
Items of over ``LONGEST`` words are therefore looked for in parts: of a passage
within the allowed share of edits, some part has no more than that share either.

An edit touches at most q runs of q words, so a passage near enough to an item
keeps a known number of its runs.  A window inside a longer passage lacks at
most the runs that the inserted words add to that number, and a window around
a shorter one has them all.  Windows with fewer runs of items of their size
are left out before, which loses nothing.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ratekit.llm.corpus import lower_ascii, read_corpus, split_words, text_slices, tidy

#: Keys per random walk, and the places of the embedding that each key samples.
KEYS, SAMPLED = 6, 4
#: Measured chance that a walk misses a passage at the greatest allowed distance under all its keys, rounded up.
#: Taken from items of 60 words with all edits insertions at even distances, the hardest to find.
MISSED = 0.87
#: Words of an item, or part of one, that is looked for as a whole.
LONGEST = 40
#: Windows that are walked at once, which bounds memory for texts that repeat an item over and over.
PORTION = 4096
#: Walks that take their bits from one random number.
_BITS = 32


def _distances(a: np.ndarray, b: np.ndarray, most: int, anywhere: bool = False) -> np.ndarray:
    """Edits between ``a`` and the first 0, 1, 2... words of ``b``, or with ``anywhere`` the best passage that
    ends there.  Where all are over ``most`` the numbers may be too low, but not ``most`` or less."""
    steps = np.arange(len(b) + 1)
    row = np.zeros_like(steps) if anywhere else steps
    for i, word in enumerate(a, 1):
        best = np.minimum(row[:-1] + (b != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[i], best]) - steps) + steps
        if row.min() > most:
            break
    return row


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Words to insert, delete or replace to turn ``a`` into ``b``; ``most`` + 1 if more are needed."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    return min(int(_distances(a, b, most)[-1]), most + 1)


def nearest_passage(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(first word, words, edits) of the passage of ``text`` nearest to ``item``; None if it is over ``most`` edits away.

    Of passages equally near, one with the first end, and of these the one whose length is closest to the item's.
    """
    to_ends = _distances(item, text, most, anywhere=True)
    edits = int(to_ends.min())
    if edits > most:
        return None
    end = int(to_ends.argmin())
    sizes = np.flatnonzero(_distances(item[::-1], text[:end][::-1], edits) == edits)
    size = int(sizes[np.abs(sizes - len(item)).argmin()])
    return end - size, size, edits


@dataclass
class BenchmarkIndex:
    """Hash tables of the items' embeddings.  ``items``: (item_id, text) pairs; those without words match nothing."""

    items: list[tuple[int | None, str | None]]
    similarity: float = 0.8
    recall: float = 0.99
    seed: int = 7
    tables: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        split = [(i, split_words(lower_ascii(t or ""))) for i, t in self.items]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.known = [(i, np.array([self.vocabulary[w] for w in words], np.int64)) for i, words in split if words]
        self.walks = math.ceil(math.log(1 - self.recall) / math.log(MISSED))
        # (item, first word, words) of every part, in order.
        self.parts = []
        for k, (_, words) in enumerate(self.known):
            cuts = np.linspace(0, len(words), -(-len(words) // LONGEST) + 1).astype(int)
            self.parts += [(k, words[a:b], int(a)) for a, b in zip(cuts, cuts[1:])]
        self.longest = max([len(words) for _, words, _ in self.parts], default=0)
        rng = np.random.default_rng(self.seed)
        # A walk's bit at a step is one bit of the product of the word's random number and the step's.
        whole = np.iinfo(np.uint64).max
        self.of_word = rng.integers(0, whole, (-(-self.walks // _BITS), len(self.vocabulary) + 1), np.uint64)
        self.of_step = rng.integers(0, whole, 2 * self.longest, np.uint64) | np.uint64(1)
        sizes = sorted({len(words) for _, words, _ in self.parts})
        self.places = {n: rng.integers(0, 2 * n, (KEYS, SAMPLED, self.walks)) for n in sizes}
        self.mix = rng.integers(1, 1 << 62, (SAMPLED, 1, 1)) | 1
        by_size = defaultdict(list)
        for part, (_, words, _) in enumerate(self.parts):
            by_size[len(words)].append(part)
        for n, items in by_size.items():
            # The longest runs of which the allowed edits must leave some.
            q = max(q for q in (1, 2, 3) if n - q + 1 > q * self.allowed(n) or q == 1)
            runs = np.unique(np.concatenate([self._runs(self.parts[i][1], q) for i in items]))
            keys = np.stack([self.keys(self.parts[i][1], np.array([0]), n)[:, 0] for i in items], axis=1)
            order = np.argsort(keys, axis=None)
            self.tables[n] = q, runs, keys.ravel()[order], np.tile(items, len(keys))[order]

    def allowed(self, n: int) -> int:
        """Edits that leave an item of ``n`` words at the required similarity."""
        return int(n * (1 - self.similarity) + 1e-9)

    def keys(self, words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """Hash keys (walk and sample, window) of the windows of ``n`` words at ``starts``."""
        at, ends = np.tile(starts, (self.walks, 1)), np.minimum(starts + n, len(words))
        walked = np.zeros((2 * n, self.walks, len(starts)), np.int32)
        padded, walk = np.append(words, 0), np.arange(self.walks)[:, None]
        source, bit = walk // _BITS, (63 - walk % _BITS).astype(np.uint64)
        for step in range(2 * n):
            word = np.where(at < ends, padded[np.minimum(at, len(words))], 0)
            walked[step] = word
            at = at + (self.of_word[source, word] * self.of_step[step] >> bit & np.uint64(1)).view(np.int64)
        sampled = np.stack([(walked[places, walk[:, 0]] * self.mix).sum(axis=0) for places in self.places[n]])
        salt = np.arange(KEYS * self.walks).reshape(KEYS, self.walks, 1) * 0x1E3779B97F4A7C15
        return (sampled ^ salt).reshape(KEYS * self.walks, len(starts))

    def _runs(self, words: np.ndarray, q: int) -> np.ndarray:
        """One number for each run of ``q`` known words; 0 where a word is unknown."""
        ends = len(words) - q + 1
        parts = [words[i : i + max(0, ends)] for i in range(q)]
        number, known = parts[0], parts[0] > 0
        for part in parts[1:]:
            number, known = number * (len(self.vocabulary) + 1) + part, known & (part > 0)
        return np.where(known, number, 0)

    def _starts(self, runs: np.ndarray, n: int) -> np.ndarray:
        """Starts of the windows of ``n`` words that keep enough runs of the items of that size."""
        q, own = self.tables[n][:2]
        least = n - q + 1 - q * self.allowed(n)
        places = np.flatnonzero(runs)
        places = places[own[np.minimum(np.searchsorted(own, runs[places]), len(own) - 1)] == runs[places]]
        first, last = places[: max(0, len(places) - least + 1)], places[least - 1 :]
        counts = np.maximum(first - (last - (n - q)) + 1, 0)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.unique(np.repeat(last - (n - q), counts) + within)

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """(text index, item index, first word, words, edits) per text and item that it repeats.

        Of several passages near the same item one of those met under the most keys is given.
        """
        number = self.vocabulary.get
        encoded = [np.array([number(w, 0) for w in split_words(lower_ascii(t or ""))], np.int64) for t in texts]
        gap = np.zeros(self.longest + 3, np.int64)
        words = np.concatenate([gap, *(part for e in encoded for part in (e, gap))])
        firsts = np.cumsum([len(gap), *(len(e) + len(gap) for e in encoded)])
        if not self.known:
            return []
        runs, matches, seen = {q: self._runs(words, q) for q in (1, 2, 3)}, [], set()
        for n, (q, _, table, parts) in self.tables.items():
            windows = self._starts(runs[q], n)
            for at in range(0, len(windows), PORTION):
                starts = windows[at : at + PORTION]
                keys = self.keys(words, starts, n).ravel()
                low, high = np.searchsorted(table, keys, "left"), np.searchsorted(table, keys, "right")
                votes = Counter()
                for hit in np.flatnonzero(high > low).tolist():
                    for part in parts[low[hit] : high[hit]].tolist():
                        votes[int(starts[hit % len(starts)]), part] += 1
                for (start, part), _ in sorted(votes.items(), key=lambda v: (-v[1], v[0])):
                    # Texts lie further apart than a window is long, so its last word is in its text or after it.
                    text, (k, sought, offset) = int(np.searchsorted(firsts, start + n - 1, "right")) - 1, self.parts[part]
                    if text < 0 or (text, k) in seen:
                        continue
                    # The window can be twice the allowed edits away from the item, and off by as many words.
                    item, first, end = self.known[k][1], int(firsts[text]), int(firsts[text]) + len(encoded[text])
                    most, begin = self.allowed(len(item)), start - offset
                    if n < len(item):
                        few = self.allowed(n)
                        near = words[max(start - 2 * few, 0) : start + n + 2 * few]
                        if _distances(sought, near, few, anywhere=True).min() > few:
                            continue  # not even this part is here
                    from_word = max(begin - 2 * most, first)
                    around = words[from_word : max(from_word, min(begin + len(item) + 2 * most, end))]
                    if passage := nearest_passage(item, around, most):
                        seen.add((text, k))
                        matches.append((text, k, from_word - first + passage[0], *passage[1:]))
        return matches


def _shared_index(docs: DataFrame, benchmark: DataFrame, similarity: float, recall: float):
    rows = benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").collect()
    return docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([(r.item_id, r.text) for r in rows], similarity, recall))


MATCHES = "doc_id long, item_id long, first_word int, n_words int, edits int"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """The benchmark items that each document repeats: one row per document row and item (``MATCHES``).

    A match is a passage of any length that ``1 - similarity`` of the item's
    words, inserted, deleted or replaced, turn into the item.
    Letters A-Z count without case.  NULL and empty texts, and items without
    words, match nothing; repeated rows each give their matches.  The
    benchmark is a published test set, small by nature: its index goes to every task.
    """
    shared = _shared_index(docs, benchmark, similarity, recall)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in text_slices(texts):
                found = index.find(texts[a:b])
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[[a + t for t, *_ in found]].array,
                        "item_id": pd.array([index.known[k][0] for _, k, *_ in found], "Int64"),
                        **{name: [f[i] for f in found] for i, name in ((2, "first_word"), (3, "n_words"), (4, "edits"))},
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(tidy(find), MATCHES)


def without_benchmark_texts(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """The rows of ``docs`` in which ``benchmark_matches`` finds nothing, with all columns."""
    shared = _shared_index(docs, benchmark, similarity, recall)

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            kept = np.ones(len(texts), bool)
            for a, b in text_slices(texts):
                kept[[a + t for t, *_ in shared.value.find(texts[a:b])]] = False
            yield batch[kept]

    return docs.mapInPandas(tidy(clean), docs.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents against all benchmark items; returns every match."""
    return benchmark_matches(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
