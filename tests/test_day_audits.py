"""Day audits and repairs against direct Python versions, over the test tables and small made-up rows."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from quoteflow.operators import day_audits, warehouse
from quoteflow.plans import queries
from quoteflow.schemas import  WAREHOUSE_SCHEMA
from quoteflow.session import read_table

from .compare import diff, same_multiset

D = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(40)]


def _row(code, day, score):
    return (code, day, score, *[None] * 9)


def test_mysql_literals(spark):
    from quoteflow.sources import mysql_script

    numbers = [0.1, -0.0, 1e300, 5e-324, 1.7976931348623157e308, 123456789.125, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(n, "it's a \\ `x`\n") for n in numbers], "n double, t string")
    for n, row in zip(numbers, df.select(mysql_script.double_literal(F.col("n")), mysql_script.text_literal(F.col("t"))).collect(), strict=True):
        if n is None or not abs(n) < float("inf"):
            assert row[0] == "NULL"
        else:
            assert "E" in row[0] and str(float(row[0])) == str(n)
        assert row[1] == "'it''s a \\\\ `x`\n'"


def test_repair_twice_changes_nothing(spark, tmp_path):
    nan = float("nan")
    history = spark.createDataFrame(
        [_row("A", D[0], 1.0), _row("A", D[1], 2.0), _row("A", D[1], 2.0), _row("A", D[2], 3.0), _row("A", D[3], 4.0), _row("A", D[3], 5.0),
         _row("A", D[4], nan), _row("A", D[4], nan), _row("A", None, None), _row("B", None, 7.0), _row("B", None, 7.0)], WAREHOUSE_SCHEMA)
    latest = spark.createDataFrame([_row("A", D[1], 2.0), _row("A", D[2], 9.0), _row("B", D[0], None)], WAREHOUSE_SCHEMA).withColumnRenamed("RECORDED_DATE", "recorded_date")
    repaired, report = warehouse.repair_days(history, latest)
    expected = [_row("A", D[0], 1.0), _row("A", D[1], 2.0), _row("A", D[2], 9.0), _row("A", D[3], 4.0), _row("A", D[3], 5.0), _row("A", D[4], nan), _row("B", None, 7.0), _row("B", D[0], None)]
    assert same_multiset([tuple(r) for r in repaired.collect()], expected)
    assert {(r["index_code"], r["recorded_date"]): r["action"] for r in report.collect()} == {
        ("A", D[1]): "collapsed", ("A", D[2]): "corrected", ("A", D[3]): "conflict", ("A", D[4]): "collapsed", ("B", D[0]): "added"}
    again, report = warehouse.repair_days(repaired, latest)
    assert same_multiset([tuple(r) for r in again.collect()], expected) and {r["action"] for r in report.collect()} == {"conflict"}


def test_rejects_are_counted_in_every_window(spark):
    catalog = spark.createDataFrame([("A", "b", "a/"), ("B", "b", "b/")], "index_code string, bucket string, raw_prefix string")
    spans = [("A", 0, 9), ("A", 0, 9), ("A", 5, 5), (None, 3, 20), ("A", 9, 3), ("C", 0, 30), ("B", 30, 31)]
    windows = spark.createDataFrame([(code, D[s], D[e]) for code, s, e in spans], "index_code string, window_start date, window_end date")
    lines = [("A", 0, "x"), ("A", 5, "x"), ("A", 5, "x"), ("A", 5, "y"), ("A", 20, "x"), ("B", 9, "x"), ("A", 21, "x"), ("C", 1, "x"), ("A", None, "z")]
    rejects = spark.createDataFrame(
        [(code, f"a/{D[d]:%Y%m%d}.csv" if d is not None else "a/none.csv", dt.datetime(2024, 1, 4, 23, tzinfo=dt.timezone.utc), reason) for code, d, reason in lines],
        "index_code string, object_key string, landed_at timestamp, reason string")
    expected = Counter()
    for code, s, e in {(c, s, e) for code, s, e in spans for c in ("A", "B") if code in (None, c)}:
        for own, day, reason in lines:
            if own == code and s <= (3 if day is None else day) <= e:
                expected[code, D[s], D[e], reason] += 1
    found = {tuple(r)[:4]: r["lines"] for r in day_audits.load_rejects_by_reason(windows, catalog, rejects).collect()}
    assert found == expected


def test_fetch_gaps(spark):
    text = lambda s, e: f"{D[s]:%d/%m/%Y} - {D[e]:%d/%m/%Y}"
    spans = [(2, 3, "x"), (2, 9, "x"), (4, 5, "x"), (12, 12, "x"), (20, 18, "x"), (15, 25, None), (24, 39, "x")]
    pages = [("A", text(s, e), html, dt.datetime(2024, 1, 30, 23, tzinfo=dt.timezone.utc)) for s, e, html in spans] + [("A", "no range", "x", dt.datetime(2024, 1, 1))]
    catalog = spark.createDataFrame([("A", D[1], None), ("B", D[3], D[8]), ("C", D[35], None), ("D", D[20], D[39])], "index_code string, listed_on date, delisted_on date")
    table = spark.createDataFrame(pages, "index_code string, range_text string, html string, fetched_at timestamp")
    covered = {n for s, e, html in spans if html for n in range(s, e + 1)}
    weekdays = lambda first, last: {n for n in range(first, last + 1) if D[n].weekday() < 5}
    expected = {("A", n) for n in weekdays(1, 29) - covered} | {("B", n) for n in weekdays(3, 8)} | {("D", n) for n in weekdays(20, 29)}
    found = day_audits.page_fetch_gaps(catalog, table).collect()
    assert len(found) == len(expected) and {(r[0], (r[1] - D[0]).days) for r in found} == expected
    assert day_audits.page_fetch_gaps(catalog, table.limit(0)).count() == 0
