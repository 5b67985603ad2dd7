"""Archives written and read back, over pages made up for these tests."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from quoteflow.llm import warc
from quoteflow.llm.queries import archived_pages_query
from quoteflow.session import fresh_dir, read_table

PAGES = [
    (5, "http://a.example/x?y#z", "same"), (3, "http://b.example", "same"), (9, "http://c.example/ü b\r\nX: 1", "same"),
    (1, None, None), (2, "http://d.example/", ""), (4, "no address", "own\r\n\r\nWARC/1.1\r\n"), (6, "http://e.example/", "é" * 400_000),
    (None, "http://f.example/", "same"), (3, "http://b.example", "same"), (5, "http://a.example/x?y#z", "same"),
]


def expected(rows, min_bytes=0):
    firsts = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= min_bytes:
            firsts[html or ""] = min(page, firsts.get(html or "", page))
    out = Counter()
    for page, _, html in rows:
        data = (html or "").encode()
        first = firsts.get(html or "")
        repeat = page is not None and first is not None and first < page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[page, len(data), digest, "revisit" if repeat else "response", first if repeat else None] += 1
    return out


@pytest.mark.parametrize("min_bytes", [0, 4, 5])
def test_round_trip(spark, min_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'x' as first_id", "0 as type")
    out = fresh_dir(spark, "warc-test")
    manifest = warc.write_archives(pages.repartition(3), out, min_bytes, file_bytes=300)
    assert manifest.count() > 3 and manifest.agg({"records": "sum"}).first()[0] == 3 * len(PAGES)
    captures = warc.assemble_captures(warc.read_records(spark, out)).collect()
    found, texts = Counter(), Counter()
    for c in captures:
        assert len(c["requests"]) == len(c["metadata"]) == 1 and c["requests"][0]["target_uri"] == c["response"]["target_uri"]
        about, r = c["metadata"][0]["fields"], c["response"]
        page, first = (None if about.get(k) is None else int(about[k]) for k in ("page-id", "refers-to-page"))
        found[page, r["payload_bytes"], r["payload_digest"], r["type"], first] += 1
        if r["type"] == "response":
            texts[page, bytes(r["payload"]).decode()] += 1
    assert found == expected(PAGES, min_bytes)
    assert all(Counter((p, h or "") for p, _, h in PAGES)[key] == n for key, n in texts.items())


def test_empty_table_gives_no_captures(spark):
    out = fresh_dir(spark, "warc-test")
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), out).count() == 0
    assert warc.assemble_captures(warc.read_records(spark, out)).count() == 0


def test_damaged_records_are_refused():
    data = b"".join(gzip.decompress(x) for x in warc._capture(1, "http://a.example/", "text", None, None, "2024-01-01T00:00:00Z"))
    assert [r["type"] for r in warc.parse_records(io.BytesIO(data))] == ["response", "request", "metadata"]
    for broken in (data.replace(b"\r\n\r\ntext", b"\r\n\r\nTEXT"), data[:-30], b"junk" + data):
        with pytest.raises(ValueError):
            list(warc.parse_records(io.BytesIO(broken)))


def test_records_join_whatever_their_order_and_gaps(spark):
    rows = [("m1", "r1", "metadata"), ("q1", "r1", "request"), ("r1", None, "response"), ("q2", "lost", "request"), ("m2", "r1", "metadata"),
            ("w", None, "warcinfo"), ("v", None, "revisit"), (None, None, "response"), (None, None, "response")]
    found = warc.assemble_captures(spark.createDataFrame(rows, "record_id string, concurrent_to string, type string")).collect()
    assert Counter((c["response"] and (c["response"]["record_id"] or "none"), len(c["requests"]), len(c["metadata"])) for c in found) == {
        ("r1", 1, 2): 1, (None, 1, 0): 1, ("v", 0, 0): 1, ("none", 0, 0): 2}


def test_query_matches_plain_version(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = archived_pages_query(spark, folder)
    assert found.dtypes == [("page_id", "bigint"), ("payload_bytes", "bigint"), ("payload_digest", "string"), ("record_type", "string"), ("refers_to", "bigint")]
    rows = [tuple(r) for r in read_table(spark, folder, "pages").select("page_id", "url", "html").collect()]
    assert Counter(tuple(r) for r in found.collect()) == expected(rows)
