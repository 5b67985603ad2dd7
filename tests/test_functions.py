"""Column functions on hand-made text, including odd values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from quoteflow.functions import (
    business_date,
    change_percent,
    change_value,
    file_batch_date,
    landing_stamp,
    normalize_cell,
    parse_date,
    parse_double,
    request_stamp,
)


def _one(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_parse_date_is_strict(spark):
    got = _one(spark, parse_date, ["05/01/2024", "31/02/2024", "7/1/2024", "05/01/2024 ", "05/01/2024 x", "KHÔNG CÓ KẾT QUẢ PHÙ HỢP", None])
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None, None]


def test_parse_double(spark):
    got = _one(spark, parse_double, ["1E3", "+3", " 12.5 ", "1,234.5", "-", "", "INFINITY", "-infinity", "NaN", "abc", "1.", ".5", "+INFINITY"])
    assert got[:3] == [1000.0, 3.0, 12.5]
    assert got[3:6] == [None, None, None]
    assert got[6] == math.inf and got[7] == -math.inf and math.isnan(got[8])
    assert got[9:] == [None, 1.0, 0.5, None]


def test_change_value_and_percent(spark):
    texts = ["4.25(0.38 %)", "4.25 (0.38 %)", "-1,204.50(-9.10 %)", "100(INFINITY %)", "-100(-INFINITY %)", "(0.5 %)", "N/A", "4.25", "4.25(0.38%)", "9(1,200.0 %)", "0(NAN %)", None]
    values = _one(spark, change_value, texts)
    percents = _one(spark, change_percent, texts)
    assert values == [4.25, 4.25, -1204.5, 100.0, -100.0, None, None, None, 4.25, 9.0, 0.0, None]
    assert percents == [0.38, 0.38, -9.1, None, None, 0.5, None, None, 0.38, 1200.0, None, None]


def test_normalize_cell(spark):
    texts = ["  1,128.54 ", "1,204.50(9.10 %)", "N/A", "", "NAN", "-", "a   b", "#N/A N/A", "na"]
    assert _one(spark, normalize_cell, texts) == ["1128.54", "1,204.50(9.10 %)", None, None, "NAN", "-", "a b", None, "na"]


def test_stamps(spark):
    assert _one(spark, landing_stamp, ["05/01/2024", "7/1/2024", "KHÔNG CÓ", " 5/1/2024"]) == ["20240105", "202417", "KHÔNG CÓ", "20241 5"]
    assert _one(spark, request_stamp, ["05/01/2024 - 06/01/2024", "5/1", None]) == ["05012024", "51", None]
    keys = ["stg_a_history/20240105.csv", "stg_a_history/KHÔNG CÓ.csv", "x/20240230.csv", "20240105", "a/b/20240105.csv"]
    assert _one(spark, file_batch_date, keys) == [dt.date(2024, 1, 5), None, None, dt.date(2024, 1, 5), dt.date(2024, 1, 5)]


def test_business_date_follows_the_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 17, 0, tzinfo=dt.timezone.utc), "Asia/Bangkok"), (dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc), "America/Toronto")],
        "ts timestamp, tz string",
    )
    got = [r[0] for r in df.select(business_date(F.col("ts"), F.col("tz"))).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2023, 12, 31)]


def test_union_of_no_batches_is_empty(spark):
    from quoteflow.operators.warehouse import union_batches

    assert union_batches([], spark).count() == 0
