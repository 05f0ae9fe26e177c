"""Archives: exact round trips, and chunk rows that never hold a whole payload."""

import base64
import gzip
import hashlib

import pytest

from licentia.llm import warc


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


# Made-up pages: equal ones, an empty and a missing one, a repeated row, a page that looks like an archive, a long one.
PAGES = [(1, "http://a.example/x y", "<p>one</p>"), (2, "http://b.example", "<p>one</p>"), (3, None, None), (4, "u", ""), (5, "u", "É𝄞"),
         (5, "u", "É𝄞"), (6, "u\r\nWARC-Type: metadata", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (7, "u", "0123456789" * 50_000),
         (None, "u", "<p>one</p>"), (None, "u", "alone")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("archives") / "all")
    pages = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, html string, content string, stored int")
    warc.write_archives(pages.repartition(3), out)
    return out


def test_records_give_every_payload_back(spark, folder):
    got = sorted((str(r.page), r.record_type, r.payload_bytes, r.payload_digest, r.refers) for r in
                 warc.read_records(spark, folder).select("*", warc.page_id("record_id").alias("page"),
                                                         warc.page_id("refers_to").alias("refers")).collect())
    revisits = {(1, "<p>one</p>"): "2", (None, "<p>one</p>"): "2", (3, None): "4"}
    want = sorted(((str(i), "revisit" if (i, html) in revisits else "response", len((html or "").encode()),
                    sha1((html or "").encode()), revisits.get((i, html))) for i, _, html in PAGES), key=str)
    assert sorted(got, key=str) == want


def test_small_payloads_are_stored_each(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:5], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), min_revisit_bytes=4)
    got = {warc_id: kind for warc_id, kind in warc.read_records(spark, str(tmp_path / "a")).select(warc.page_id("record_id"), "record_type").collect()}
    assert got == {"1": "revisit", "2": "response", "3": "response", "4": "response", "5": "response"}


def test_a_long_payload_comes_in_chunks_with_running_digests(spark, folder):
    rows = warc.read_chunks(spark, folder, chunk_bytes=60_000).where(warc.page_id("record_id") == "7").orderBy("chunk").collect()
    text = b"0123456789" * 50_000
    assert [r.chunk for r in rows] == list(range(9)) and [r["last"] for r in rows] == [False] * 8 + [True]
    assert b"".join(r.data for r in rows) == text and max(len(r.data) for r in rows) == 60_000
    assert [r.payload_digest for r in rows] == [sha1(text[:r.payload_bytes]) for r in rows]


def test_other_archives(spark, tmp_path):
    def record(kind, body, *headers):
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *headers, f"Content-Length: {len(body)}", "", body, "", ""]).encode()

    parts = [record("warcinfo", "software: x"), record("resource", "data", "WARC-Record-ID: <urn:uuid:1>"), record("revisit", "", "WARC-Refers-To: <urn:uuid:1>")]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    got = warc.read_records(spark, str(tmp_path)).collect()
    assert [(r.record_type, r.record_id, r.payload_bytes, r.payload_digest) for r in got] == [
        ("warcinfo", None, 11, sha1(b"software: x")), ("resource", "<urn:uuid:1>", 4, sha1(b"data")), ("revisit", None, None, None)]
    (tmp_path / "cut.warc").write_bytes(parts[0][:-8])
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.read_records(spark, str(tmp_path / "a")).count() == 0
