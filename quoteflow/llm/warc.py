"""Write fetched pages as WARC archives and read archives back as one row per capture.

A capture is a request, a response and a metadata record, each in a gzip member of its own. The
request and the metadata name their response in ``WARC-Concurrent-To``. A page whose payload an
earlier page has becomes a ``revisit`` record: headers, digest and the address of the original, but
no payload. Reading joins the records of a capture again through those identifiers.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.token_files import filesystem
from quoteflow.session import fresh_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "path string, records long, bytes long"
_RECORD = (
    "record_id string, concurrent_to string, type string, target_uri string, date string, refers_to_uri string, "
    "refers_to_date string, http_head string, fields map<string,string>, payload_bytes long, payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers write digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, headers: list[tuple[str, str | None]], block: bytes) -> tuple[str, bytes]:
    """Id and bytes of one record; headers without a value are left out."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    lines = [("WARC-Type", kind), ("WARC-Record-ID", name), *headers, ("Content-Length", str(len(block)))]
    head = "".join(f"{key}: {value}\r\n" for key, value in lines if value is not None)
    return name, gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 1)


def _header_value(text: str | None) -> str | None:
    """An address fit for a header: control characters and spaces are percent-encoded."""
    return None if text is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _capture(page_id: int | None, url: str | None, html: str | None, first_id: int | None, first_url: str | None, date: str) -> Iterator[bytes]:
    payload, uri = (html or "").encode(), _header_value(url)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    about = [("WARC-Date", date), ("WARC-Target-URI", uri)]
    digest = ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")
    kind = ("Content-Type", "application/http; msgtype=response")
    if first_id is None:
        name, data = _record("response", [*about, digest, kind], http + payload)
    else:
        original = [("WARC-Profile", _PROFILE), ("WARC-Refers-To-Target-URI", _header_value(first_url)), ("WARC-Refers-To-Date", date)]
        name, data = _record("revisit", [*about, *original, digest, kind], http)
    yield data
    path = re.sub(r"^[^/]*//[^/?#]*|#.*", "", uri or "") or "/"
    together = ("WARC-Concurrent-To", name)
    yield _record("request", [*about, together, ("Content-Type", "application/http; msgtype=request")], f"GET {path} HTTP/1.1\r\n\r\n".encode())[1]
    fields = {"page-id": page_id, "refers-to-page": first_id}
    block = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
    yield _record("metadata", [*about, together, ("Content-Type", "application/warc-fields")], block.encode())[1]


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``first_id`` and ``first_url`` to pages whose payload a page with a smaller id has.

    Payloads under ``min_bytes`` are never repeats. The originals are written first, so that a very
    common payload can be split over tasks when the pages are joined with them.
    """
    spark = pages.sparkSession
    keyed = pages.withColumn("__sha1", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes
    firsts = keyed.where(long_enough & F.col("page_id").isNotNull()).groupBy("__sha1").agg(
        F.min(F.struct(F.col("page_id").alias("first_id"), F.col("url").alias("first_url"))).alias("first"), F.count(F.lit(1)).alias("n"))
    out = fresh_dir(spark, "payload-originals")
    firsts.where("n > 1").select("__sha1", "first.*").write.parquet(out)
    found = keyed.join(spark.read.parquet(out), "__sha1", "left")
    repeats = long_enough & (F.col("first_id") < F.col("page_id"))
    return found.select(*pages.columns, *(F.when(repeats, F.col(c)).alias(c) for c in ("first_id", "first_url")))


def write_archives(pages: DataFrame, out: str, min_bytes: int = 0, file_bytes: int = 1 << 30, date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``out`` and return their manifest.

    ``out`` is a new folder that all executors share, as a path or URI. Of pages with equal payloads
    the one with the smallest id is stored; rows that repeat that id are stored as well. Rows without
    an id are always stored. Null texts are empty payloads, null addresses are left out. Files are
    closed at about ``file_bytes``. A task renames its files once they are whole and the manifest
    names those that count, so lost and repeated tasks do no harm. An empty table gives no files.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = filesystem(out)
        store.create_dir(folder)
        path, sink, records, size = "", None, 0, 0

        def close() -> pa.RecordBatch:
            sink.close()
            store.move(f"{folder}/{path}.partial", f"{folder}/{path}")
            return pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                if sink is None:
                    path, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = store.open_output_stream(f"{folder}/{path}.partial")
                for data in _capture(*(value.as_py() for value in row), stamp):
                    sink.write(data)
                    records, size = records + 1, size + len(data)
                if size >= file_bytes:
                    yield close()
                    sink = None
        if sink is not None:
            yield close()

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    with_originals(rows, min_bytes).mapInArrow(write, _MANIFEST).write.parquet(f"{out}/manifest")
    return pages.sparkSession.read.parquet(f"{out}/manifest")


def _header_lines(lines: Iterator[bytes]) -> dict[str, str]:
    """Headers up to the first empty line, by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for line in lines:
        if not line.strip():
            break
        key, _, value = line.decode("utf-8", "replace").partition(":")
        found.setdefault(key.strip().lower(), value.strip())
    return found


def parse_records(source: BinaryIO, payloads: bool = True) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, one dictionary each.

    ``payload`` is what follows the HTTP headers, or the whole block of records without any. Its
    digest is compared with the header's; a revisit has none, so its size and digest come from its
    headers. Raises ValueError for damaged records.
    """
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = _header_lines(iter(source.readline, b""))
        length = int(head.get("content-length", -1))
        block = source.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"record {head.get('warc-record-id')} is cut off")
        kind, http, fields = head["warc-type"], None, None
        if head.get("content-type", "").startswith("application/http"):
            http, _, block = block.partition(b"\r\n\r\n")
        elif head.get("content-type") == "application/warc-fields":
            fields = _header_lines(iter(block.splitlines()))
        size, digest = len(block), payload_digest(block)
        said = head.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind == "revisit":
            size, digest = int(_header_lines(iter(http.splitlines())).get("content-length", 0)) if http else 0, said
        elif kind == "response" and said and said != digest:
            raise ValueError(f"record {head.get('warc-record-id')} is damaged")
        yield {
            "record_id": head.get("warc-record-id"), "concurrent_to": head.get("warc-concurrent-to"), "type": kind,
            "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
            "refers_to_uri": head.get("warc-refers-to-target-uri"), "refers_to_date": head.get("warc-refers-to-date"),
            "http_head": None if http is None else http.decode("utf-8", "replace"), "fields": None if fields is None else list(fields.items()),
            "payload_bytes": size, "payload_digest": digest, "payload": block if payloads and kind == "response" else None}


def read_records(spark: SparkSession, out: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that the manifest under ``out`` names."""
    schema = spark.createDataFrame([], _RECORD).schema
    arrow = pa.schema([
        (f.name, {"long": pa.int64(), "binary": pa.binary(), "map": pa.map_(pa.string(), pa.string())}.get(f.dataType.typeName(), pa.string()))
        for f in schema])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = filesystem(out)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{folder}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                rows, held = [], 0
                for row in parse_records(source, payloads):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    manifest = spark.read.parquet(f"{out}/manifest").select("path")
    return manifest.repartition(max(1, min(manifest.count(), 10_000)), "path").mapInArrow(read, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``requests``, ``metadata``.

    Records that name another in ``WARC-Concurrent-To`` join it; the others stand for themselves.
    One shuffle on that identifier brings the few records of a capture together. ``response`` is the
    response or revisit, null when the archives lack it; record types other than these four give no
    rows. Records without any identifier are captures of their own.
    """
    known = records.where(F.col("type").isin("response", "revisit", "request", "metadata"))
    key = F.coalesce("concurrent_to", "record_id", F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string")))
    grouped = known.select(key.alias("capture_id"), F.struct(*records.columns).alias("record")).groupBy("capture_id").agg(F.collect_list("record").alias("records"))

    def of(*kinds: str) -> F.Column:
        return F.filter("records", lambda r: r["type"].isin(*kinds))

    return grouped.select("capture_id", F.get(of("response", "revisit"), F.lit(0)).alias("response"), of("request").alias("requests"), of("metadata").alias("metadata"))
