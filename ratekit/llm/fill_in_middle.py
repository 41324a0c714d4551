"""Fill-in-the-middle training texts: part of a text moves behind its end, for a model to learn to fill gaps.

Two cuts part a text into prefix, middle and suffix.  They lie between units
of choice (characters, words or lines) and are found with a wavelet matrix
over the classes of a batch's UTF-8 bytes: a byte continues a character or
begins one, which may also begin a word, a line or both.  Ranks of classes add
up to the number of units before any byte, and bisection on that sum gives the
byte where a wanted unit begins.  So texts are never taken apart character by
character, and cuts never fall inside one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import read_corpus, size_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# ---------------------------------------------------------------- counting and finding units

# Classes of bytes: within a character, or the first byte of one that begins nothing else, a word, a line, or both.
WITHIN, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
UNITS = {
    "characters": (CHARACTER, WORD, LINE, LINE_AND_WORD),
    "words": (WORD, LINE_AND_WORD),
    "lines": (LINE, LINE_AND_WORD),
}


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 ``data``; words are parted by ASCII white space."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    before = np.append(True, space[:-1])
    new_line = np.append(True, data[:-1] == 0x0A)
    classes = np.full(len(data), CHARACTER, np.uint8)
    classes[before & ~space] = WORD
    classes[new_line] = np.where(space[new_line], LINE, LINE_AND_WORD)
    classes[(data & 0xC0) == 0x80] = WITHIN
    return classes


class WaveletMatrix:
    """Bit-planes of small numbers, highest bit first, each parted by its bits for the next; answers ranks."""

    def __init__(self, values: np.ndarray, width: int = 3) -> None:
        self.width, self.planes = width, []
        for bit in reversed(range(width)):
            ones = (values >> bit & 1).view(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.planes.append((words, np.append(0, before), len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of ``ends``."""
        start, ends = np.zeros(1, np.int64), ends
        for plane, (words, before, zeros) in enumerate(self.planes):
            bit = value >> (self.width - 1 - plane) & 1
            start, ends = (self._move(words, before, zeros, bit, at) for at in (start, ends))
        return ends - start

    @staticmethod
    def _move(words: np.ndarray, before: np.ndarray, zeros: int, bit: int, at: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & mask)
        return zeros + ones if bit else at - ones


class UnitIndex:
    """Counts and finds the units of texts that lie one after another in ``data``, each after a line break."""

    def __init__(self, data: bytes, units: str) -> None:
        self.matrix = WaveletMatrix(byte_classes(np.frombuffer(data, np.uint8)))
        self.classes = UNITS[units]

    def before(self, places: np.ndarray, classes: tuple[int, ...] | None = None) -> np.ndarray:
        """Units that begin before each place."""
        return sum(self.matrix.rank(c, places) for c in classes or self.classes)

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.before(ends, UNITS["characters"]) - self.before(starts, UNITS["characters"])

    def cut(self, starts: np.ndarray, ends: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The place in each text (``starts`` to ``ends``) that has ``units`` whole units before it."""
        wanted = self.before(starts) + units
        low, high = starts.copy(), ends.copy()
        # The greatest place with no more than the wanted units before it is where the next one begins.
        while (low < high).any():
            middle = (low + high + 1) // 2
            within = self.before(middle) <= wanted
            low, high = np.where(within, middle, low), np.where(within, high, middle - 1)
        return np.where(units == 0, starts, low)


# ---------------------------------------------------------------- the operator


def _draw(digest: Column, number: int) -> Column:
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, units: str = "characters", seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """doc_id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` per row of ``docs``.

    Cuts and form are drawn from a hash of ``seed`` and doc_id, so a repeated
    run gives the same texts.  ``moved_percent`` of the texts take the form
    ``psm`` (prefix, suffix, middle) or, for ``suffix_first_percent`` of these,
    ``spm`` (suffix, prefix, middle), with a mark before each part.  The others
    stay ``plain``, as do empty and NULL texts (which count as empty) and texts
    that hold a mark themselves.  Plain rows have NULL part lengths.  Repeated
    rows and NULL doc_ids are kept; other columns are dropped.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    drawn = (
        docs.select(doc_id.alias("doc_id"), text.alias("text"), digest.alias("digest"))
        .withColumn(
            "form",
            F.when((F.col("text") == "") | marked | (_draw(F.col("digest"), 3) % 100 >= moved_percent), PLAIN)
            .when(_draw(F.col("digest"), 4) % 100 < suffix_first_percent, SUFFIX_FIRST)
            .otherwise(PREFIX_FIRST),
        )
        .select("doc_id", "text", "form", *(_draw(F.col("digest"), i).alias(f"cut_{i}") for i in (1, 2)))
    )

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in size_slices(pc.binary_length(batch.column("text")).to_pylist(), 4_000_000):
                yield _moved(batch.slice(a, b - a), units)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(move, schema)


def _moved(batch: pa.RecordBatch, units: str) -> pa.RecordBatch:
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    data = b"\n".join([b"", *texts])
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + 1) - lengths
    ends = starts + lengths
    index = UnitIndex(data, units)
    n = index.before(ends) - index.before(starts)
    drawn = np.stack([batch.column(name).to_numpy() for name in ("cut_1", "cut_2")]) % (n + 1)
    first, second = (index.cut(starts, ends, cut) for cut in np.sort(drawn, axis=0))
    forms, output = batch.column("form").to_pylist(), []
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    for form, a, b, c, d in zip(forms, starts.tolist(), first.tolist(), second.tolist(), ends.tolist()):
        if form == PLAIN:
            output.append(data[a:d])
        elif form == PREFIX_FIRST:
            output.append(b"".join((p, data[a:b], s, data[c:d], m, data[b:c])))
        else:
            output.append(b"".join((s, data[c:d], p, data[a:b], m, data[b:c])))
    plain = np.array([form == PLAIN for form in forms], bool)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(n),
            batch.column("form"),
            pa.array(index.characters(starts, first), mask=plain),
            pa.array(index.characters(first, second), mask=plain),
            pa.array(output, pa.binary()).cast(pa.string()),
        ],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The original text, from an output of ``fill_in_middle`` and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    rest = F.lit(1 << 30)
    outer = F.substring_index(output, MIDDLE, 1)
    middle = F.substring(output, F.length(outer) + 4, rest)

    def parts(mark: str) -> tuple[Column, Column]:
        """What lies between the first mark and ``mark``, and what follows up to the middle."""
        first = F.substring_index(F.substring(outer, F.lit(4), rest), mark, 1)
        return first, F.substring(outer, F.length(first) + 7, rest)

    prefix, suffix = parts(SUFFIX)
    other_suffix, other_prefix = parts(PREFIX)
    return (
        F.when(form == PLAIN, output)
        .when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
        .otherwise(F.concat(other_prefix, middle, other_suffix))
    )


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents; returns counts, and digests of each output and of the text restored from it."""
    moved = fill_in_middle(read_corpus(spark, data_dir))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


# Reference SQL (DuckDB) for the same result over the table documents.
DOCUMENT_FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, ''))::BIGINT AS n, sha256('1:' || doc_id) AS digest
  FROM documents),
cuts AS (
  SELECT *, ('0x' || substr(digest, 1, 8))::BIGINT % (n + 1) AS a, ('0x' || substr(digest, 9, 8))::BIGINT % (n + 1) AS b,
         CASE WHEN n = 0 OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                OR ('0x' || substr(digest, 17, 8))::BIGINT % 100 >= 90 THEN 'plain'
              WHEN ('0x' || substr(digest, 25, 8))::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn),
parts AS (
  SELECT *, substring(text, 1, least(a, b)) AS prefix, substring(text, least(a, b) + 1, abs(a - b)) AS middle,
         substring(text, greatest(a, b) + 1) AS suffix FROM cuts)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN least(a, b) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN abs(a - b) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
              ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
