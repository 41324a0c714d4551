"""What the corpus operators share: reading the tables, splitting words, a bounded memo, shared files."""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratekit.sources.raw import read_table

#: A word is a run of characters other than ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The same pattern for Spark SQL's regular expressions.
WORD_SQL = r"[^\x20\x09-\x0D]+"

def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return read_table(spark, data_dir, table)


def with_columns_schema(docs: DataFrame, ddl: str) -> StructType:
    """The schema of ``docs`` followed by the columns of ``ddl``."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(ddl).fields])


def spread(files: DataFrame) -> DataFrame:
    """Deal out a short list of files evenly, for tasks whose work is in the files, not in the rows."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and nothing else."""
    return text.encode().lower().decode()


def split_words(text: str) -> list[str]:
    """The words of ``text`` in order (the matches of ``WORD``)."""
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    return list(filter(None, text.split(" ")))


def distinct_words(texts: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of texts that come as lists of words; each word's place among them; how many each text has."""
    coded = texts.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return words, coded.indices.to_numpy(), np.diff(texts.offsets.to_numpy())


def joined_ids(ids: list[bytes], place: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Each text's 32-bit ids, put together from those of its distinct words (see ``distinct_words``)."""
    flat = np.frombuffer(b"".join(ids), "<i4")
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts, n = (np.cumsum(lengths) - lengths)[place], lengths[place]
    ends = np.append(0, np.cumsum(n))
    found = flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], n)]
    cuts = ends[np.append(0, np.cumsum(sizes))].tolist()
    return [found[a:b] for a, b in zip(cuts, cuts[1:])]


def text_slices(texts: list[str], max_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of ``texts`` of about ``max_chars`` characters, one text at least."""
    return size_slices(map(len, texts), max_chars)


def size_slices(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose ``sizes`` add up to ``most`` or less, or hold one item."""
    start = total = end = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total, end = total + size, i + 1
    if start < end:
        yield start, end


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` over a task's batches; afterwards free memory goes back to the system.

    Python workers live on between tasks, and would keep it from the operators that follow.
    """

    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


class Memo:
    """Results per distinct word, computed for all unseen words of a slice at once.

    Natural text repeats most of its words, so each is worked out once.  When
    the memo would hold more than ``limit`` words it keeps those that slices
    have met again, which are mostly the frequent ones.  That bounds a
    worker's memory and never changes a result.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 400_000) -> None:
        self.compute, self.limit, self.known, self.again = compute, limit, {}, set()

    def learn(self, word_lists: list[list[str]]) -> Callable:
        """Make every word of ``word_lists`` known; returns the lookup function."""
        needed, known = set().union(*word_lists), self.known
        unseen = list(needed.difference(known))
        met = needed.difference(unseen)
        self.again |= met
        if len(known) + len(unseen) > self.limit:
            kept = self.again if len(self.again) + len(unseen) <= self.limit else met
            self.known, self.again = {w: known[w] for w in kept}, set()
            known = self.known
        known.update(zip(unseen, self.compute(unseen)))
        return known.__getitem__


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def open_shared(path: str, mode: str = "rb"):
    """Open a file of the shared storage (local disk, HDFS or an object store) from any executor."""
    fs, inner = pyarrow.fs.FileSystem.from_uri(path)
    return fs.open_input_file(inner) if mode == "rb" else fs.open_output_stream(inner, compression=None)
