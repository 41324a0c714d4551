"""WARC archives: write pages with repeated payloads as revisits, and read archives that may be damaged.

Every record is a gzip member of its own.  The reader checks each record: the
member's checksum, the header, the length and the block's digest.  After a
failed check it searches for the next valid member (or, in plain archives,
the next version line), goes on from there, and logs the bytes left out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import open_shared, read_corpus, spread
from ratekit.session import new_output_dir, stored

VERSION, MEMBER = b"WARC/1.1\r\n", b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20
_LONGEST_HEADER = 1 << 20


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


# ---------------------------------------------------------------- records


@dataclass
class Record:
    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header."""
        return self.block.partition(b"\r\n\r\n")[2]

    @property
    def payload_bytes(self) -> int:
        """The full payload's length, which a revisit's HTTP header keeps."""
        found = re.search(rb"(?i)\r\ncontent-length: *(\d+)", self.block.partition(b"\r\n\r\n")[0])
        return int(found[1]) if found else len(self.payload)


@dataclass
class Gap:
    """Bytes that belong to no valid record, and why the first of them failed."""

    offset: int
    length: int
    reason: str


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One page as a compressed record; a revisit of page ``first`` has no payload of its own."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{first}>"}
    else:
        block += payload
    headers |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = VERSION + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _parse_head(head: bytes) -> dict[str, str]:
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.\d", version):
        raise ValueError("no version line")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _checked(headers: dict[str, str], block: bytes) -> None:
    stated = headers.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != digest(block):
        raise ValueError("wrong block digest")


def _read_member(source, offset: int) -> Record:
    """The record in the gzip member at ``offset``; raises an error unless every check passes."""
    source.seek(offset)
    unpacker, parts, taken = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        chunk = source.read(_CHUNK)
        if not chunk:
            raise ValueError("cut short")
        parts.append(unpacker.decompress(chunk))
        taken += len(chunk)
        if len(parts) == 1 and not VERSION.startswith(parts[0][:7]):
            raise ValueError("no version line")
    data = b"".join(parts)
    head, mark, rest = data.partition(b"\r\n\r\n")
    headers = _parse_head(head)
    length = int(headers["content-length"])
    if not mark or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("wrong length")
    _checked(headers, rest[:length])
    return Record(offset, taken - len(unpacker.unused_data), headers, rest[:length])


def _read_plain(source, offset: int) -> Record:
    """The uncompressed record at ``offset``."""
    source.seek(offset)
    head = b""
    while b"\r\n\r\n" not in head:
        chunk = source.read(4096)
        if not chunk or len(head) > _LONGEST_HEADER:
            raise ValueError("no end of the header")
        head += chunk
        if not VERSION.startswith(head[:7]):
            raise ValueError("no version line")
    head = head.partition(b"\r\n\r\n")[0]
    headers = _parse_head(head)
    length = int(headers["content-length"])
    source.seek(offset + len(head) + 4)
    block = source.read(length + 4)
    if length < 0 or block[length:] != b"\r\n\r\n":
        raise ValueError("wrong length")
    _checked(headers, block[:length])
    return Record(offset, len(head) + 4 + length + 4, headers, block[:length])


def _find(source, mark: bytes, start: int) -> int | None:
    """Position of the next ``mark`` at or after ``start``."""
    kept, at = b"", start
    source.seek(start)
    while chunk := source.read(_CHUNK):
        data = kept + chunk
        if (found := data.find(mark)) >= 0:
            return at - len(kept) + found
        kept, at = data[-len(mark) + 1 :], at + len(chunk)
    return None


def read_archive(source) -> Iterator[Record | Gap]:
    """All valid records of a seekable file, compressed or plain, and the gaps between them, in order."""
    size, at, gap, reason = source.seek(0, 2), 0, None, ""
    # The next position of each mark stays known until the search has passed it, so damage is read once.
    ahead = dict.fromkeys((MEMBER, VERSION[:7]), -1)
    while at < size:
        source.seek(at)
        member = source.read(3) == MEMBER
        try:
            record = (_read_member if member else _read_plain)(source, at)
        except (ValueError, KeyError, zlib.error) as error:
            if gap is None:
                gap, reason = at, str(error)
            for mark, known in ahead.items():
                if known <= at:
                    found = _find(source, mark, at + 1)
                    ahead[mark] = size if found is None else found
            at = min(ahead.values())
            continue
        if gap is not None:
            yield Gap(gap, at - gap, reason)
            gap = None
        yield record
        at += record.length
    if gap is not None:
        yield Gap(gap, size - gap, reason)


# ---------------------------------------------------------------- tables


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, file_bytes: int = 64 << 20) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``folder``; returns the list of files (path, records).

    Of pages with the same payload of ``least_revisit`` bytes or more the one
    with the smallest page_id is written whole and the others as revisits of
    it; rows that repeat the smallest page_id are all written whole.  A NULL
    html is an empty payload.  A page without a page_id is a revisit where
    its payload has a page with one, else a response.
    """
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = html.withColumn("sha", F.sha1("html"))
    firsts = keyed.groupBy("sha").agg(F.min("page_id").alias("first"))
    revisit = (F.octet_length("html") >= least_revisit) & ~F.col("page_id").eqNullSafe(F.col("first"))
    linked = keyed.join(firsts, "sha").select("page_id", "url", "html", F.when(revisit, F.col("first")).alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sink, path, size, records = None, "", 0, 0
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["page_id"]]
            firsts = [None if pd.isna(i) else int(i) for i in batch["first"]]
            for page_id, url, text, first in zip(ids, batch["url"], batch["html"], firsts):
                if sink is None:
                    path, size, records = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = open_shared(path, "wb")
                data = page_record(page_id, url, text.encode(), first)
                sink.write(data)
                size, records = size + len(data), records + 1
                if size >= file_bytes:
                    sink.close()
                    sink = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if sink is not None:
            sink.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    # Only listed files count, so what a lost task has left behind is never read.
    return stored(linked.mapInPandas(write, "path string, records long"), "archives")


ENTRIES = (
    "path string, offset long, length long, gap string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)


def _page_number(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def read_archives(files: DataFrame) -> DataFrame:
    """Every record and every gap (``gap`` tells why) of the archives at ``path`` (``ENTRIES``)."""

    def entries(path: str) -> Iterator[tuple]:
        with open_shared(path) as source:
            for x in read_archive(source):
                if isinstance(x, Gap):
                    yield path, x.offset, x.length, x.reason, None, None, None, None, None
                    continue
                kind = x.headers.get("warc-type")
                sha = digest(x.payload) if kind == "response" else x.headers.get("warc-payload-digest", "")[5:]
                page, first = (_page_number(x.headers.get(h)) for h in ("warc-record-id", "warc-refers-to"))
                yield path, x.offset, x.length, None, page, x.payload_bytes, sha, kind, first

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ENTRIES.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                found = pd.DataFrame(list(entries(path)), columns=names, dtype=object)
                yield found.astype({c: "Int64" for c in names if c in ("offset", "length", "page_id", "payload_bytes", "refers_to")})

    return spread(files.select("path")).mapInPandas(read, ENTRIES)


def undamaged(entries: DataFrame) -> DataFrame:
    """The records of ``entries``; a gap among them raises an error, as its pages would be missing."""
    message = F.concat(F.lit("damaged archive: "), "path", F.lit(" at byte "), F.col("offset").cast("string"))
    return entries.filter(F.when(F.col("gap").isNotNull(), F.raise_error(message)).otherwise(True))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return each as read back from the archives."""
    folder = new_output_dir(spark, "warc")
    entries = read_archives(write_archives(read_corpus(spark, data_dir, "pages"), folder))
    return undamaged(entries).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
