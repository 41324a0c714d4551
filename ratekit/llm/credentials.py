"""Secret scanning with linked multipart credentials.

Some secrets show by their form alone: assignments to telling names, access
identifiers, long hex strings.  Others, such as a bare random string or a
service address, mean nothing alone, but a secret key beside its access
identifier, or a login beside its endpoint, is a credential.  Such weak
candidates are joined by interval with the parts that complement them: both
must begin in the same scope (text without an empty line), and an address
must also lie within a given distance.  Only then are they reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import read_corpus, tidy, with_columns_schema

#: Strong kinds in the order of their report: pattern, the group whose length counts, its least length.
STRONG = {
    "assign": (
        re.compile(
            r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
_HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Weak kinds: a bare secret key, and an address with a host that services use.
WEAK = {
    "secret": re.compile(
        r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z0-9+/]{40}|(?<![.?&#%])[A-Za-z0-9+/_-]{22,128}={0,2})(?![A-Za-z0-9+/_=-])"
    ),
    "endpoint": re.compile(r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,}"),
}
#: What makes a weak candidate a part of a credential: a part of one of these kinds nearby.
COMPLEMENTS = {"secret": ("access", "endpoint"), "endpoint": ("access", "assign", "secret")}
KINDS = (*STRONG, *WEAK)
#: Where letters change case, or letters and digits meet.
_CHANGE = re.compile(r"(?=[a-z][A-Z0-9]|[A-Z][a-z0-9]|[0-9][A-Za-z])")
_SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, str]


def _varied(text: str, least_bits: float = 3.5) -> bool:
    """Whether a string is as mixed as random keys are (entropy per character)."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) >= least_bits


def _bare_key(text: str) -> bool:
    """Whether a string is as mixed as a secret key.

    Keys of 40 characters are a known form.  Of other lengths, from 128 bits in
    base64 on, paths and long names occur too; random characters change their
    kind at every second place, and those don't.
    """
    if not _varied(text):
        return False
    if len(text) == 40 and not set("_=-") & set(text):
        return True
    kinds = any(map(str.isupper, text)) and any(map(str.islower, text)) and any(map(str.isdigit, text))
    return kinds and len(_CHANGE.findall(text)) >= 0.3 * len(text)


def strong_spans(text: str) -> list[Span]:
    """(start, end, kind) of what is a secret by its form, leftmost first and without overlaps per kind."""
    found = []
    for kind, (pattern, group, least) in STRONG.items():
        # Whole runs of 32 and more are the only hex matches that can pass.
        for m in (_HEX_RUN if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), m.end(), kind))
    return found


def linked_spans(text: str, strong: list[Span], distance: int = 400) -> list[Span]:
    """Weak candidates that begin in the scope of a complementary part.

    An address and its complement are at most ``distance`` apart; an access
    identifier and its secret key belong together anywhere in their scope.
    """
    weak = [(m.start(), m.end(), k) for k, p in WEAK.items() if k != "endpoint" or "://" in text for m in p.finditer(text)]
    weak = [s for s in weak if s[2] != "secret" or _bare_key(text[s[0] : s[1]])]
    ordered = sorted(strong)
    starts, reach = [s[0] for s in ordered], list(accumulate((s[1] for s in ordered), max))
    weak = [w for w in weak if not (i := bisect_left(starts, w[1])) or reach[i - 1] <= w[0]]
    if not weak:
        return []
    ends = np.array([m.start() for m in _SCOPE_END.finditer(text)], np.int64)
    by_kind = {k: np.array(sorted(s[0] for s in [*strong, *weak] if s[2] == k), np.int64) for k in KINDS}
    found = []
    for start, end, kind in weak:
        scope = np.searchsorted(ends, start)
        first, last = int(ends[scope - 1]) if scope else 0, int(ends[scope]) if scope < len(ends) else len(text)
        for other in COMPLEMENTS[kind]:
            starts, near = by_kind[other], "endpoint" in (kind, other)
            low, high = (max(start - distance, first), min(end + distance, last)) if near else (first, last)
            if np.searchsorted(starts, high) > np.searchsorted(starts, low):
                found.append((start, end, kind))
                break
    return found


def secret_spans(text: str | None) -> list[Span]:
    """All reported spans of a text by start, then kind; positions in code points, end exclusive."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted([*strong, *linked_spans(text, strong)], key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = "array<struct<start:int,end:int,kind:string>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in each whole text (none: an empty list).

    NULL and empty texts have no secrets.  A column named ``secrets`` is
    replaced; all other columns and all rows are kept.
    """
    docs = docs.drop("secrets")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(secrets=[
                [{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(t or None)] for t in batch["text"]
            ])

    return docs.mapInPandas(tidy(scan), with_columns_schema(docs, f"secrets {SPANS}"))


def redact_secrets(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace the reported spans of ``scan_secrets`` by ``mark`` in ``text``; overlapping spans become one mark."""

    def redact(texts: pd.Series, secrets: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, secrets):
            if text is not None and len(spans):
                parts, at = [], 0
                for span in spans:
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], mark]
                    at = max(at, span["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    return scanned.withColumn("text", F.pandas_udf(redact, "string")("text", "secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents; returns counts of the strong kinds and the spans as text."""
    found = scan_secrets(read_corpus(spark, data_dir).select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    strong = F.filter("secrets", lambda s: s.kind.isin(*STRONG))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of_kind, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
