"""From raw documents to token ids: identify languages, drop near-duplicates and benchmark texts, redact
secrets, encode.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs,
data_dir)`` that works on everything its predecessor kept; between steps the
documents are written as Parquet.  A run that is given a folder of its own
can be started again after a failure and goes on after the last finished step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import read_corpus, tokenizer_path
from ratekit.llm.credentials import redact_secrets, scan_secrets
from ratekit.llm.decontamination import without_benchmark_texts
from ratekit.llm.language_id import UNKNOWN, identify_languages, learn_filters
from ratekit.llm.piece_encoder import encode_pieces
from ratekit.llm.simhash import without_near_duplicates
from ratekit.session import fs_create, fs_exists, new_output_dir
from ratekit.sources.report_io import write_table

#: A text is in no known language if its best language contains fewer of its n-grams.
LEAST_LANGUAGE_SCORE = 0.2

#: Left in a stage's folder once all its documents are written.
FINISHED = "_finished"


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; texts without one go."""
    found = identify_languages(docs, learn_filters(docs))
    known = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return without_benchmark_texts(docs, read_corpus(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document goes."""
    clean = redact_secrets(scan_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secrets", redact),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages over the documents under ``data_dir``.

    ``work_dir`` is a folder on shared storage that keeps each stage's
    documents; stages that have finished there are read, not run again.  Use a
    new one when the input changes.  Without it every run starts afresh.
    """
    folder = work_dir or new_output_dir(spark, "corpus_pipeline")
    docs = read_corpus(spark, data_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        # The marker follows the last file, so what an interrupted write has left is replaced.
        if not fs_exists(spark, f"{path}/{FINISHED}"):
            write_table(stage(spark, docs, data_dir), path)
            fs_create(spark, f"{path}/{FINISHED}")
        docs = spark.read.parquet(path)
    return docs
