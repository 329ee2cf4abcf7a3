"""WARC archives read back, with payloads stored once."""

import hashlib
import zlib

import pytest

from gridrollup.llm import warc
from gridrollup.session import work_dir


def test_pages_survive_and_copies_become_revisits(spark):
    long, tricky = "é" * 600, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    rows = [(1, "http://a/1", long), (7, None, long), (3, "http://a/ 3\r\n", long), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (8, "u", ""), (9, "u", tricky), (10, "u", tricky), (None, "u", "no id")]
    path = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path, "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        body, r = (html or "").encode(), found[page_id]
        refers = {1: 7, 3: 7, 9: 10}.get(page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.refers_to, r.record_type) == (refers, "revisit" if refers else "response")
        assert r.payload == (b"" if refers else body)
    restored = {r.page_id: r.payload for r in warc.restore_payloads(warc.read_archives(spark, path)).collect()}
    assert restored == {page_id: (html or "").encode() for page_id, _, html in rows}


def test_every_record_is_a_gzip_member(spark):
    rows = [(i, "u", text, 1) for i, text in enumerate(["a", "b" * 5000, "", "é" * 9_000_000])]
    path = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string, payload int").coalesce(1), path, "2024-01-01T00:00:00Z")
    archive = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect() if r.path.endswith(".warc.gz"))
    records = []
    while archive:
        member = zlib.decompressobj(wbits=31)
        records.append(member.decompress(archive))
        archive = member.unused_data
    assert [r[:8] for r in records if r] == [b"WARC/1.1"] * 4
    assert all(r.endswith(b"\r\n\r\n") for r in records if r)


def test_damage_is_noticed():
    import gzip
    record = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:00\r\n"
              "Content-Length: 42\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi" + "\r\n\r\n")
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(gzip.compress(record.encode())))


def test_no_pages(spark):
    path = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path, "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, path).count() == 0
