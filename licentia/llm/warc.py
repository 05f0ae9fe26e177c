"""Web pages as WARC archives, read back as a table of chunks.

Writing: every page becomes one record. Pages with equal payloads are stored
once; the others revisit that record and hold only its headers.

Reading: a payload of any size becomes rows of (record, chunk number), each at most ``chunk_bytes`` long.
A row carries the size and digest of the payload up to its end, so the
last row of a record describes the whole payload, and no task ever holds more
than a few chunks of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licentia.sources.csv_files import open_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"
_ID = "urn:page:"

CHUNKS = {"record_id": "string", "record_type": "string", "uri": "string", "refers_to": "string", "chunk": "int",
          "data": "binary", "payload_bytes": "long", "payload_digest": "string", "last": "boolean"}
_ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def base32_sha1(data: F.Column) -> F.Column:
    """A binary column's SHA-1 in upper-case base 32: each 5 hex digits make 4 of its characters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page into new gzipped archives in ``folder``, a path that Spark can write to.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest id is
    stored and the others refer to it. Text payloads are written in UTF-8; NULL is an empty payload. A
    NULL URL leaves its header out, and blanks and control characters in URLs are percent-encoded.
    Rows that repeat an id each get their record; a page without an id is stored
    unless an equal one has an id. Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("content", F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha2("payload", 256)))
    stored = pages.groupBy("content").agg(F.max("id").alias("stored"))
    records = pages.join(stored, "content", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("id").eqNullSafe(F.col("stored"))
    http = F.concat(F.lit(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: ")),
                    F.octet_length("payload").cast("string"), F.lit(2 * _END))
    block = F.concat(http, F.when(~revisit, F.col("payload").cast("string")).otherwise(""))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    headers = F.concat_ws(
        _END, F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        _header("WARC-Record-ID", _record_id("id")), F.lit(f"WARC-Date: {date}"), _header("WARC-Target-URI", uri),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
        F.when(revisit, _header("WARC-Refers-To", _record_id("stored"))), F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"), _header("Content-Length", F.octet_length(block).cast("string")))
    # The writer ends every row with a line break, the second of the two that end a record.
    records.select(F.concat(headers, F.lit(2 * _END), block, F.lit(_END))).write.options(
        lineSep=_END, compression="gzip").text(folder)


def _lines(*lines: str) -> str:
    return _END.join(lines)


def _header(name: str, value: F.Column) -> F.Column:
    return F.concat(F.lit(f"{name}: "), value)


def _record_id(column: str) -> F.Column:
    return F.concat(F.lit(f"<{_ID}"), F.coalesce(F.url_encode(F.col(column).cast("string")), F.lit("")), F.lit(">"))


def page_id(record_id: str) -> F.Column:
    """The id a record was written for, as text; NULL for pages without one and for other archives' ids."""
    own = F.regexp_extract(record_id, f"^<?{_ID}([^>]+)>?$", 1)
    return F.url_decode(F.when(own != "", own))


def read_chunks(spark: SparkSession, folder: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The payload chunks of every record in the archives of ``folder``, gzipped ones (``.gz``) included.

    Columns: record_id, record_type, uri, refers_to, chunk (from 0), data (NULL without ``with_data``),
    payload_bytes and payload_digest (upper-case base 32 SHA-1) of the payload up to and with this chunk, and last.
    An empty payload has one empty chunk. A revisit has one without data, with the size
    and digest of the payload it refers to as its headers state them. HTTP headers are no part of a payload. A damaged or cut-off archive raises an error.

    An archive is read by one task from its start to its end, through pyarrow's file systems.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path")
    schema = ", ".join(f"{name} {kind}" for name, kind in CHUNKS.items())
    return archives.mapInArrow(partial(_read, chunk_bytes=chunk_bytes, with_data=with_data), schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``read_chunks``' last row, which describes the whole payload."""
    return read_chunks(spark, folder, with_data=False).where("last").drop("chunk", "data", "last")


def _read(batches: Iterator[pa.RecordBatch], chunk_bytes: int, with_data: bool) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with _open(path) as stream:
                for row in chunks_in(stream, chunk_bytes):
                    size += len(row[5])
                    held.append(row if with_data else (*row[:5], None, *row[6:]))
                    if size >= chunk_bytes or len(held) >= 10_000:
                        yield _batch(held)
                        held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, _ARROW[kind]) for column, kind in zip(zip(*rows), CHUNKS.values())],
                                      list(CHUNKS))


def _open(path: str) -> io.BufferedIOBase:
    stream = open_file(path)
    return gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream


def chunks_in(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of every record of one archive, in the order of ``CHUNKS``."""
    while first := stream.readline(1 << 16):
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {first[:40]!r}")
        headers, _ = _headers(stream, 1 << 30)
        left = int(headers["content-length"])
        http = {}
        if headers.get("content-type", "").startswith("application/http"):
            _, status = _line(stream, left)
            http, size = _headers(stream, left - status)
            left -= status + size
        described = [headers.get(h) for h in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
        if headers.get("warc-type") == "revisit":
            stated = int(http["content-length"]) if "content-length" in http else None
            yield (*described, 0, b"", stated, headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, True)
            _skip(stream, left, chunk_bytes)
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while chunk == 0 or done < left:
            data = stream.read(min(chunk_bytes, left - done))
            if not data and done < left:
                raise EOFError("the archive ends within a record")
            digest.update(data)
            done += len(data)
            yield (*described, chunk, data, done, base64.b32encode(digest.digest()).decode(), done == left)
            chunk += 1


def _line(stream: io.BufferedIOBase, limit: int) -> tuple[bytes, int]:
    line = stream.readline(limit)
    if limit > 0 and not line:
        raise EOFError("the archive ends within a record")
    return line, len(line)


def _headers(stream: io.BufferedIOBase, limit: int) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, by lower-case name, and the bytes they took."""
    headers, taken = {}, 0
    while taken < limit:
        line, size = _line(stream, limit - taken)
        taken += size
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, taken


def _skip(stream: io.BufferedIOBase, size: int, step: int) -> None:
    while size > 0:
        size -= len(stream.read(min(step, size)) or b" " * size)
