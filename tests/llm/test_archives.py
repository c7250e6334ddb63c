"""Archives written and read back, also without the library's own reader."""

import hashlib
from collections import defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from tillroll.llm.archives import archived_pages, opened, read_archives, records_in, write_archives


@pytest.fixture(scope="module")
def pages(spark, prose):
    # Made-up pages: long and short copies, nulls, a null and a repeated id, line breaks in a url.
    long, short = f"<p>é{prose(300, 1)}", f"<p>{prose(20, 2)}"
    rows = [(i, f"http://a.example/{i}", f"<html>{prose(100 + i, i)}</html>") for i in range(40)]
    rows += [(i, f"http://b.example/{i}", long) for i in range(100, 130)] + [(i, None, short) for i in (200, 201)]
    rows += [(None, "http://c.example\r\nX: 1", long), (129, "again", long), (300, "", None), (301, "x", ""), (302, "x", "a" * 1000), (303, "x", "a" * 1000), (304, "x", "a" * 999), (305, "x", "a" * 999)]
    return spark.createDataFrame([(*r, 5, "z") for r in rows], "page_id int, url string, html string, row int, digest string").repartition(3)


def expected(rows):
    """What each page's record must say, from comparing all payloads."""
    texts = [(r.page_id, (r.html or "").encode()) for r in rows]
    ids, seen, want = defaultdict(list), set(), []
    for i, t in texts:
        ids[t].append(-1 if i is None else i)
    for i, t in sorted(texts, key=lambda x: -1 if x[0] is None else x[0]):
        last = max(ids[t])
        first = len(t) < 1000 or (i == last and t not in seen)
        seen |= {t} if first else set()
        want.append((i, len(t), hashlib.sha1(t).hexdigest(), "response" if first else "revisit", None if first else last))
    return sorted(want, key=repr)


def test_pages_come_back(pages, tmp_path):
    archives = write_archives(pages, f"file:{tmp_path}/a b", size=20_000)
    got = read_archives(archives).collect()
    assert archives.count() > 3 and archives.agg(F.sum("records")).first()[0] == len(got)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=repr) == expected(pages.collect())
    assert all(hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in got if r.record_type == "response")
    assert {r.payload for r in got if r.record_type == "revisit"} == {None}


def test_records_are_frames_behind_a_dictionary(pages, tmp_path):
    (path,) = (r.archive for r in write_archives(pages.coalesce(1), str(tmp_path)).collect())
    data = open(path, "rb").read()
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == bytes.fromhex("5d2a4d18")
    learned = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    rest, records = data[8 + size :], []
    while rest:
        frame = zstandard.ZstdDecompressor(dict_data=learned).decompressobj()
        records.append(frame.decompress(rest))
        rest = frame.unused_data
    assert len(records) == pages.count() + 1
    assert all(r.startswith(b"WARC/1.1\r\nWARC-Type: ") and r.endswith(b"\r\n\r\n") for r in records)
    assert not any(line.startswith(b"X: 1") for r in records for line in r.split(b"\r\n"))
    with opened(path, "r") as file:
        heads = [head for head, _ in records_in(file)]
    ids = {h["WARC-Record-ID"] for h in heads if h["WARC-Type"] == "response"}
    assert {h["WARC-Refers-To"] for h in heads if h["WARC-Type"] == "revisit"} <= ids


def test_pages_table(spark, pages, tmp_path):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = archived_pages(spark, str(tmp_path))
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(pages.collect())
    assert read_archives(write_archives(pages.limit(0), f"{tmp_path}/none")).collect() == []
