"""Arrival notices: unwrapping, filtering, de-duplication and triggers against direct Python versions."""

import datetime as dt
import json
import os
from collections import defaultdict
from urllib.parse import unquote_plus

from quoteflow.operators import notices

from .compare import diff, same_multiset


def python_unwrap(notice_id, received_at, body):
    """(records, reason) for one notice, reading every record of every message."""
    try:
        env = json.loads(body)
        recs = env["Records"]
        if not isinstance(recs, list):
            raise ValueError
    except (ValueError, TypeError, KeyError):
        return [], "bad_body"
    out = []
    for i, r in enumerate(recs):
        sns = (r or {}).get("Sns") or {}
        try:
            msg = json.loads(sns["Message"])
            inner = msg["Records"]
            if not isinstance(inner, list):
                raise ValueError
        except (ValueError, TypeError, KeyError):
            return [], "bad_message"
        for j, e in enumerate(inner):
            s3 = e.get("s3") or {}
            key = (s3.get("object") or {}).get("key")
            t = e.get("eventTime")
            when = dt.datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None) if t else None
            out.append((notice_id, i, j, sns.get("MessageId"), e.get("eventName"), (s3.get("bucket") or {}).get("name"), unquote_plus(key) if key else key, when, received_at))
    if not out:
        return [], "empty"
    return out, None


def _load(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "arrival_notices.parquet"))
    rows = df.collect()
    expected, rejects = [], []
    for r in rows:
        recs, reason = python_unwrap(r.notice_id, r.received_at, r.body)
        expected += recs
        if reason:
            rejects.append((r.notice_id, r.received_at, reason))
    return df, expected, rejects


def test_unwrap_whole_table(spark, data_root):
    df, expected, expected_rejects = _load(spark, data_root)
    records, rejects = notices.unwrap_notifications(df)
    actual = [tuple(r) for r in records.collect()]
    assert same_multiset(actual, expected), diff(actual, expected)
    actual_rejects = [tuple(r) for r in rejects.collect()]
    assert same_multiset(actual_rejects, expected_rejects), diff(actual_rejects, expected_rejects)


def test_filter_dedup_and_trigger(spark, data_root):
    df, expected, _ = _load(spark, data_root)
    catalog = spark.read.parquet(os.path.join(data_root, "sf0.01", "index_catalog.parquet"))
    cat = [(c.index_code, c.bucket, c.raw_prefix) for c in catalog.collect()]
    accepted = []
    for n, si, ri, mid, name, bucket, key, when, recv in expected:
        if name != "ObjectCreated:Put" or key is None:
            continue
        for code, b, prefix in cat:
            if b == bucket and key.startswith(prefix):
                accepted.append((n, si, ri, mid, code, bucket, key, when, recv))
    records, _ = notices.unwrap_notifications(df)
    got = [tuple(r) for r in notices.filter_arrivals(records, catalog).collect()]
    assert same_multiset(got, accepted), diff(got, accepted)

    first = {}
    deliveries = defaultdict(set)
    for n, si, ri, mid, *_rest, recv in expected:
        deliveries[mid].add(n)
        if mid not in first or (recv, n) < first[mid]:
            first[mid] = (recv, n)
    want = [(m, f[1], f[0], len(deliveries[m])) for m, f in first.items()]
    got = [tuple(r) for r in notices.arrival_dedup(records).collect()]
    assert same_multiset(got, want), diff(got, want)

    groups = defaultdict(list)
    for n, si, ri, mid, code, bucket, key, when, recv in accepted:
        name = key.rsplit("/", 1)[-1]
        stem = name[:-4] if name.endswith(".csv") else name
        try:
            day = dt.datetime.strptime(stem, "%Y%m%d").date() if len(stem) == 8 and stem.isdigit() else None
        except ValueError:
            day = None
        if day:
            groups[(code, day)].append((recv, when, mid))
    want = [(c, d, min(x[0] for x in v), max((x[1] for x in v if x[1]), default=None), len({x[2] for x in v if x[2] is not None})) for (c, d), v in groups.items()]
    got = [tuple(r) for r in notices.arrival_trigger(notices.filter_arrivals(records, catalog)).collect()]
    assert same_multiset(got, want), diff(got, want)


def test_prefix_and_contains_matching(spark):
    cols = "notice_id long, sns_idx int, record_idx int, message_id string, event_name string, bucket string, object_key string, event_time timestamp, received_at timestamp"
    recs = spark.createDataFrame(
        [
            (1, 0, 0, "m1", "ObjectCreated:Put", "lake", "stg_a_history/20240105.csv", None, None),
            (2, 0, 0, "m2", "ObjectCreated:Put", "lake", "cleaned/stg_a_history/20240105.csv", None, None),
            (3, 0, 0, "m3", "ObjectRemoved:Delete", "lake", "stg_a_history/20240105.csv", None, None),
            (4, 0, 0, "m4", "ObjectCreated:Put", "other", "stg_a_history/20240105.csv", None, None),
        ],
        cols,
    )
    cat = spark.createDataFrame([("AAAAA", "lake", "stg_a_history/")], "index_code string, bucket string, raw_prefix string")
    assert sorted(r.notice_id for r in notices.filter_arrivals(recs, cat).collect()) == [1]
    assert sorted(r.notice_id for r in notices.filter_arrivals(recs, cat, match="contains").collect()) == [1, 2]


def test_folder_join_matches_prefix_comparison(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "arrival_notices.parquet"))
    catalog = spark.read.parquet(os.path.join(data_root, "sf0.01", "index_catalog.parquet"))
    records, _ = notices.unwrap_notifications(df)
    put = records.where("event_name = 'ObjectCreated:Put'")
    rule = (put.bucket == catalog.bucket) & put.object_key.startswith(catalog.raw_prefix)
    accepted = notices.filter_arrivals(records, catalog)
    expected = [tuple(r) for r in put.join(catalog, rule).select(*[catalog[c] if c == "index_code" else put[c] for c in accepted.columns]).collect()]
    found = [tuple(r) for r in accepted.collect()]
    assert found and same_multiset(found, expected), diff(found, expected)
