"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams that are typical of it.  The
filters are sliced by position: one row of bits holds the same position of
all filters, a bit per language, so the rows of an n-gram's few positions,
ANDed, give all languages containing it at once.  A text's n-grams are looked
up in this way; each language's count of hits, corrected for the share that
its filter reports by chance, decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import read_corpus, text_slices, tidy, with_columns_schema

UNKNOWN = "und"
GRAM = 3
_CODE_BITS = 21
#: Scripts from here on (Chinese characters, kana, Yi, Hangul) have thousands of letters.
_MANY_LETTERS = 0x2E80
#: Odd multipliers for the positions of an n-gram in the filters.
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint64)


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed letter n-grams of all texts (lower case, a run of other characters as one break), the index
    of each one's text, and per text whether it has a letter.

    Where a script has thousands of letters, a letter says as much as three
    elsewhere; it is an n-gram by itself and a break to its neighbours.  So a
    language's n-grams stay few enough to be met again.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = _letters()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (owner[1:] != owner[:-1])
    has_letter = np.bincount(owner[codes > 0], minlength=len(texts)) > 0
    codes, owner = codes[kept], owner[kept]
    alone = codes >= _MANY_LETTERS
    parts = np.where(alone, np.uint64(0), codes) if alone.any() else codes
    grams = np.zeros(max(0, len(codes) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        grams = grams << np.uint64(_CODE_BITS) | parts[i : len(codes) - GRAM + 1 + i]
    inside = owner[: len(grams)] == owner[GRAM - 1 :]
    if alone.any():
        middle = slice(GRAM // 2, GRAM // 2 + len(grams))
        grams = np.where(alone[middle], codes[middle], grams)
        inside &= grams > 0  # nothing but breaks
    return grams[inside], owner[: len(grams)][inside], has_letter


@dataclass(frozen=True)
class LanguageFilters:
    """``rows[position, word]`` holds a bit per language; ``chance[l]`` is language l's false positive rate."""

    languages: tuple[str, ...]
    rows: np.ndarray
    chance: np.ndarray

    @staticmethod
    def positions(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        shift = np.uint64(64 - size.bit_length() + 1)
        for mix in _MIX:
            yield ((grams ^ grams >> np.uint64(31)) * np.uint64(mix)) >> shift

    @classmethod
    def build(cls, typical: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters with about 16 positions for each n-gram of the largest language."""
        languages = tuple(sorted(typical))
        size = 1 << max(10, math.ceil(math.log2(16 * max([1, *map(len, typical.values())]))))
        rows = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
        for i, language in enumerate(languages):
            for at in cls.positions(typical[language], size):
                rows[at, i // 64] |= np.uint64(1 << i % 64)
        filled = [np.mean(rows[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        return cls(languages, rows, np.array(filled, float) ** len(_MIX))

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """Per n-gram, the bit mask of the languages whose filter contains it."""
        found = None
        for at in self.positions(grams, len(self.rows)):
            found = self.rows[at] if found is None else found & self.rows[at]
        return found

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its score from 0 to 1."""
        grams, owner, has_letter = text_grams(texts)
        masks, total = self.containing(grams), np.bincount(owner, minlength=len(texts))
        shares = np.zeros((len(texts), len(self.languages)))
        for i, chance in enumerate(self.chance):
            hit = (masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(bool)
            counts = np.bincount(owner[hit], minlength=len(texts))
            shares[:, i] = np.clip((counts / np.maximum(total, 1) - chance) / (1 - chance), 0, 1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = shares.argmax(axis=1)
        score = np.where(has_letter, shares[np.arange(len(texts)), best], 0.0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], score


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each language's texts hold each n-gram, over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for a, b in text_slices(texts):
                    grams, n = np.unique(text_grams(texts[a:b])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    rows = labelled.filter("lang is not null and text is not null").select("lang", "text")
    return rows.mapInPandas(tidy(count), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


#: So an n-gram counts if a language has it once in a million: all that its texts hold but for chance finds.
MIN_SHARE = 1e-6


def learn_filters(labelled: DataFrame, min_share: float = MIN_SHARE, min_ratio: float = 0.5) -> LanguageFilters:
    """Learn the filters from all ``labelled`` rows (text, lang).

    An n-gram is typical of a language if it makes up ``min_share`` of the
    language's n-grams and at least ``min_ratio`` of its share in any other
    language.  That bounds a language's filter to 1 / min_share n-grams,
    whatever the size of the corpus.
    """
    counts = gram_counts(labelled)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    common = shares.filter(F.col("share") >= min_share)
    highest = common.groupBy("gram").agg(F.max("share").alias("highest"))
    typical = common.join(highest, "gram").filter(F.col("share") >= min_ratio * F.col("highest"))
    found = typical.select("lang", "gram").toPandas()
    return LanguageFilters.build({k: g.to_numpy(np.int64).view(np.uint64) for k, g in found.groupby("lang")["gram"]})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the text alone.

    A text that is NULL or has no letter is ``und`` with score 0.  Columns of
    these two names are replaced; all others are kept, and so is every row.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in text_slices(texts):
                languages, scores = shared.value.predict(texts[a:b])
                yield batch.iloc[a:b].assign(lang_pred=languages, score=scores)

    return docs.mapInPandas(tidy(predict), with_columns_schema(docs, "lang_pred string, score double"))


def held_out_rows(folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with filters learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    filters = learn_filters(docs.filter(~held_out_rows()))
    found = identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out_rows().alias("held_out"), "lang_pred", "score")
