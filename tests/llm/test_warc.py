"""Web archives: records read back, damaged archives, and pages with equal content."""

from __future__ import annotations

import gzip
import io
from collections import defaultdict

import pytest

from basketlab.llm.warc import encode_record, read_archives, read_records, sha1_base32, write_archives

DATE = "2026-01-01T00:00:00Z"
PAGES = (
    [(i, f"http://a.example/{i}", "shared by a third") for i in range(20)]
    + [(30 + i, f"http://b.example/{i}", f"page {i % 20}") for i in range(30)]
    + [(70, None, None), (71, "http://c.example/\r\nX: y", ""), (72, "http://ä.example/", "ü\r\n\r\nWARC/1.1\r\n" * 40_000)]
)


def test_records_follow_each_other_and_open_with_gzip():
    bodies = [b"", b"one", b"\r\n\r\n" * 9, b"long " * 200_000]
    packed = b"".join(encode_record(i, "http://x.example/", body, None, DATE) for i, body in enumerate(bodies))
    records = list(read_records(io.BytesIO(packed)))
    assert [r.payload for r in records] == bodies and all(r.intact for r in records)
    assert gzip.decompress(packed).count(b"WARC/1.1\r\n") == len(bodies)


def test_damage_is_noticed():
    # Deliberately corrupted archives, made up for the test.
    packed = encode_record(1, None, b"some content", None, DATE)
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(packed[:-12])))
    changed = gzip.compress(gzip.decompress(packed).replace(b"some content", b"same content"))
    assert [r.intact for r in read_records(io.BytesIO(changed))] == [False]
    longer = gzip.compress(gzip.decompress(packed) + b"more")
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(longer)))


@pytest.mark.parametrize("least", [0, 8])
def test_pages_with_equal_content_are_stored_once(spark, least):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    holders = defaultdict(list)
    for page_id, _, html in PAGES:
        holders[html or ""].append(page_id)
    expected = []
    for page_id, _, html in PAGES:
        body, last = (html or "").encode(), max(holders[html or ""])
        revisit = page_id != last and len(body) >= least
        expected.append((page_id, "revisit" if revisit else "response", last if revisit else None, len(body), sha1_base32(body)))
    manifest = write_archives(pages, least, archive_bytes=2000)
    records = read_archives(manifest).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in records) == sorted(expected)
    assert all(r.intact for r in records)
    stored = {r.page_id: bytes(r.payload) for r in records if r.record_type == "response"}
    assert all(stored[max(ids)] == html.encode() for html, ids in holders.items())
    assert read_archives(write_archives(pages.limit(0))).count() == 0
