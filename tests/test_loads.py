"""Whole-day replacement: NULL dates survive, reloads are idempotent, failures change nothing."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import warehouse
from quoteflow.plans import jobs
from quoteflow.schemas import CLEANED_ZONE_SCHEMA, RAW_COLUMNS, WAREHOUSE_SCHEMA
from quoteflow.sources import warehouse_files, zones

from .compare import diff, same_multiset

D1, D2, D3 = dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 6)


def _wh(spark, rows):
    full = [(code, d, score, *([None] * 9)) for code, d, score in rows]
    return spark.createDataFrame(full, WAREHOUSE_SCHEMA)


def _lines(spark, rows):
    """Landed lines: (object_key, landed_at hour, line_no, index_code, date text, close text)."""
    full = [
        (k, dt.datetime(2024, 1, 7, h, tzinfo=dt.timezone.utc), n, code, d, c, *([None] * 8)) for k, h, n, code, d, c in rows
    ]
    cols = "object_key string, landed_at timestamp, line_no int, index_code string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(full, cols)


def _target(spark):
    return _wh(spark, [("A", D1, 1.0), ("A", D2, 2.0), ("A", None, 9.0), ("B", D2, 5.0), ("A", D2, 2.0)])


def _landed(spark):
    return _lines(
        spark,
        [
            ("a/20240105.csv", 1, 1, "A", "05/01/2024", "20"),
            ("a/20240105.csv", 2, 1, "A", "05/01/2024", "21"),  # a corrected later version
            ("a/20240105.csv", 2, 1, "A", "05/01/2024", "21"),  # the same line landed twice
            ("a/20240105.csv", 2, 2, "A", "04/01/2024", "7"),  # dated another day: rejected
            ("a/20240106.csv", 1, 1, "A", "KHÔNG CÓ KẾT QUẢ PHÙ HỢP", "KHÔNG CÓ KẾT QUẢ PHÙ HỢP"),
            ("a/KHÔNG CÓ KẾT QUẢ PHÙ HỢP.csv", 1, 1, "A", "KHÔNG CÓ KẾT QUẢ PHÙ HỢP", "x"),
        ],
    )


def _expected():
    return [("A", D1, 1.0), ("A", None, 9.0), ("B", D2, 5.0), ("A", D2, 21.0), ("A", D2, 21.0)]


def _rows(df):
    return [(r.index_code, r.RECORDED_DATE, r.INDEX_SCORE) for r in df.collect()]


def test_load_twice_equals_load_once(spark):
    work = tempfile.mkdtemp(prefix="load-")
    path = f"{work}/wh"
    jobs.seed_warehouse(_target(spark), path)
    for _ in range(2):
        out, rejects, _ = jobs.load_cleaned_days(spark, _landed(spark), path, work, "2024-01-01", "2024-01-31")
        got = _rows(out)
        assert same_multiset(got, _expected()), diff(got, _expected())
    assert sorted((r.batch_date, r.RECORDED_DATE) for r in rejects.collect()) == [(D2, D1), (D3, None)]


def test_query_form_of_replacement(spark):
    landed = _landed(spark)
    from quoteflow.operators.raw_zone import clean_current_zone

    incoming = clean_current_zone(landed).where(F.col("batch_date").isNotNull())
    accepted, _ = warehouse.split_incoming(incoming)
    got = _rows(warehouse.replace_index_days(_target(spark), accepted, incoming.select("index_code", "batch_date")))
    assert same_multiset(got, _expected()), diff(got, _expected())
    # The calendar form empties every window day and appends incoming rows unchecked.
    got = _rows(warehouse.replace_dates(_target(spark), incoming, "2024-01-05", "2024-01-06"))
    want = [("A", D1, 1.0), ("A", None, 9.0), ("A", D2, 21.0), ("A", D2, 21.0), ("A", D1, 7.0), ("A", None, None)]
    assert same_multiset(got, want), diff(got, want)


def test_fail_mode_leaves_target_unchanged(spark):
    work = tempfile.mkdtemp(prefix="load-")
    path = f"{work}/wh"
    jobs.seed_warehouse(_target(spark), path)
    with pytest.raises(jobs.MissingDaysError):
        jobs.load_cleaned_days(spark, _landed(spark), path, work, "2024-01-01", "2024-01-31", on_missing="fail")
    got = _rows(warehouse_files.read_table(spark, path))
    want = _rows(_target(spark))
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("step", ["_write_months", "_publish"])
def test_failed_load_leaves_the_old_version(spark, tmp_path, monkeypatch, step):
    path = f"{tmp_path}/wh"
    warehouse_files.write_table(_target(spark), path)
    real = getattr(warehouse_files, step)

    def failing(*args):
        # Writing months fails after its files are there, publishing before.
        if step == "_write_months":
            real(*args)
        raise RuntimeError("failed on purpose")

    accepted, days = _wh(spark, [("A", D2, 50.0)]), spark.createDataFrame([("A", D2), ("C", D3)], "index_code string, batch_date date")
    monkeypatch.setattr(warehouse_files, step, failing)
    with pytest.raises(RuntimeError):
        warehouse_files.replace_days(spark, path, accepted, days)
    assert same_multiset(_rows(warehouse_files.read_table(spark, path)), _rows(_target(spark)))
    monkeypatch.setattr(warehouse_files, step, real)
    assert warehouse_files.replace_days(spark, path, accepted, days) == {"days_replaced": 2, "rows_appended": 1}
    assert same_multiset(_rows(warehouse_files.read_table(spark, path)), [("A", D1, 1.0), ("A", None, 9.0), ("B", D2, 5.0), ("A", D2, 50.0)])
    assert same_multiset(_rows(warehouse_files.read_table(spark, path, version=1)), _rows(_target(spark)))


def test_load_reads_and_writes_only_its_months(spark, tmp_path):
    path, may = f"{tmp_path}/wh", dt.date(2024, 5, 2)
    warehouse_files.write_table(_wh(spark, [("A", D1, 1.0), ("A", may, 2.0), ("A", None, 3.0)]), path)
    _, before = warehouse_files._version(spark, path)
    warehouse_files.replace_days(spark, path, _wh(spark, []), spark.createDataFrame([("A", may)], "index_code string, batch_date date"))
    _, after = warehouse_files._version(spark, path)
    assert after == {m: f for m, f in before.items() if m != "2024-05"} and len(after) == 2
    with pytest.raises(ValueError):
        warehouse_files.read_table(spark, f"{tmp_path}/none")


def test_cleaned_zone_csv_round_trip_keeps_non_finite_values(spark):
    root = tempfile.mkdtemp(prefix="zone-") + "/cleaned"
    vals = [math.nan, math.inf, -math.inf, 1.2345678901234e13, None, 0.1]
    rows = [(D2, "k", i, "A", D2, v, *([None] * 9)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, CLEANED_ZONE_SCHEMA)
    zones.write_cleaned_zone(df, root, fmt="csv")
    zones.write_cleaned_zone(df, root, fmt="csv")
    back = sorted(zones.read_cleaned_zone(spark, root, D1, D3, fmt="csv").collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in back] == list(range(len(vals)))
    for r, v in zip(back, vals):
        assert (r.INDEX_SCORE is None and v is None) or (math.isnan(v) and math.isnan(r.INDEX_SCORE)) or r.INDEX_SCORE == v


def test_only_announced_files_are_loaded(spark, tmp_path):
    import json

    def notice(n, *keys):
        """An arrival notice made up for this test."""
        records = [{"eventName": "ObjectCreated:Put", "s3": {"bucket": {"name": "b"}, "object": {"key": k}}} for k in keys]
        return (n, dt.datetime(2024, 1, 8), json.dumps({"Records": [{"Sns": {"MessageId": str(n), "Message": json.dumps({"Records": records})}}]}))

    notices = [notice(1, "a/20240105.csv", "a/20240109.csv"), notice(2, "a/20240105.csv"), (3, dt.datetime(2024, 1, 8), "{")]
    arrived = spark.createDataFrame(notices, "notice_id long, received_at timestamp, body string")
    catalog = spark.createDataFrame([("A", "b", "a/")], "index_code string, bucket string, raw_prefix string")
    jobs.seed_warehouse(_target(spark), f"{tmp_path}/wh")
    for _ in range(2):
        out, left_out = jobs.load_announced_files(spark, _landed(spark), arrived, catalog, f"{tmp_path}/wh")
        assert same_multiset(_rows(out), _expected()), diff(_rows(out), _expected())
    assert [r["notice_id"] for r in left_out["bad_notices"].collect()] == [3]
    assert [r["object_key"] for r in left_out["unannounced_files"].collect()] == ["a/20240106.csv"]
    assert [r["object_key"] for r in left_out["absent_files"].collect()] == ["a/20240109.csv"]
    assert [r["RECORDED_DATE"] for r in left_out["rejected_lines"].collect()] == [D1]
