"""WARC archives: round trip with revisits, and recovery of records from deliberately damaged archives."""

from __future__ import annotations

import gzip
import io
import random

import pytest

from ratekit.llm.warc import Gap, digest, page_record, read_archive, read_archives, undamaged, write_archives


def _records(n=30):
    rng = random.Random(7)
    return [page_record(i, f"http://x/{i}", rng.randbytes(rng.randrange(4000)), None) for i in range(n)]


def _pages(data):
    found = list(read_archive(io.BytesIO(data)))
    gaps = [x for x in found if isinstance(x, Gap)]
    assert sum(x.length for x in found) == len(data)
    return [int(x.headers["warc-record-id"][10:-1]) for x in found if not isinstance(x, Gap)], gaps


def test_records_after_damage_are_recovered_and_gaps_logged():
    records = _records()
    assert _pages(b"".join(records)) == (list(range(30)), [])
    broken = list(records)  # damage made up for the test
    broken[3] = broken[3][: len(broken[3]) // 2]
    broken[7] = b"\x00" * 50 + broken[7]
    broken[12] = broken[12][:-6] + b"\xff" + broken[12][-5:]
    broken[29] = broken[29][:-1]
    pages, gaps = _pages(b"".join(broken))
    assert pages == [i for i in range(30) if i not in (3, 12, 29)]
    starts = [sum(map(len, broken[:i])) for i in (3, 7, 12, 29)]
    assert [(g.offset, g.length) for g in gaps] == list(zip(starts, (len(broken[3]), 50, len(broken[12]), len(broken[29]))))


def test_plain_archives_too():
    plain = [gzip.decompress(r) for r in _records(8)]
    assert _pages(b"".join(plain))[0] == list(range(8))
    plain[2] = plain[2].replace(b"WARC/1.1", b"WURC/1.1")
    plain[5] = plain[5][:-40]
    pages, gaps = _pages(b"".join(plain))
    assert pages == [0, 1, 3, 4, 6, 7] and len(gaps) == 2
    assert _pages(b"") == ([], []) and len(_pages(b"nothing here")[1]) == 1


def test_pages_come_back_with_revisits(spark, tmp_path):
    rows = [(5, "u\n é", "same"), (3, None, "same"), (9, "u", "é"), (4, "u", None), (2, "u", ""), (None, "u", "same"), (9, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_archives(write_archives(pages, str(tmp_path), file_bytes=1)).collect()
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str)
    sha = lambda x: digest(x.encode())
    expected = [
        (5, 4, sha("same"), "revisit", 3), (3, 4, sha("same"), "response", None), (None, 4, sha("same"), "revisit", 3),
        (9, 2, sha("é"), "response", None), (9, 2, sha("é"), "response", None),
        (4, 0, sha(""), "revisit", 2), (2, 0, sha(""), "response", None),
    ]
    assert got == sorted(expected, key=str)
    large = read_archives(write_archives(pages, str(tmp_path), least_revisit=3)).filter("record_type = 'revisit'")
    assert sorted(r.payload_bytes for r in large.collect()) == [4, 4]
    assert read_archives(write_archives(pages.limit(0), str(tmp_path))).count() == 0


class _Counted(io.BytesIO):
    """A file that counts the bytes read from it."""

    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def test_damage_is_searched_once():
    records = [gzip.decompress(page_record(i, None, bytes(60_000), None)) for i in range(300)]
    for i in range(0, 300, 2):  # damage made up for the test: every other block fails its digest
        records[i] = records[i][:-9] + b"\x01" + records[i][-8:]
    source = _Counted(b"".join(records))
    found = list(read_archive(source))
    assert sum(isinstance(x, Gap) for x in found) == 150 == len(found) / 2
    # Each failed record costs one chunk of the search at most, however long the archive is.
    assert source.taken < 300 * (1 << 20) // 2 + 3 * sum(map(len, records))


def test_a_gap_in_ones_own_archive_is_an_error(spark, tmp_path):
    path = tmp_path / "damaged.warc.gz"  # damage made up for the test
    whole = b"".join(_records(3))
    path.write_bytes(whole[:-40])
    entries = read_archives(spark.createDataFrame([(str(path),)], "path string"))
    assert entries.count() == 3
    with pytest.raises(Exception, match="damaged archive"):
        undamaged(entries).collect()
    path.write_bytes(whole)
    assert undamaged(entries).select("page_id").count() == 3
