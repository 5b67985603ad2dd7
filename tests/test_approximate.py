"""Approximate queries meet their accuracy rules against exact answers."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from quoteflow.operators.clean import clean_quotes
from quoteflow.plans import queries


def test_distinct_dates_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {r.index_code: r.approx_dates for r in queries.approx_distinct_dates_query(spark, folder).collect()}
    exact = clean_quotes(spark.read.parquet(os.path.join(folder, "landed_quotes.parquet")))
    exact = {r[0]: r[1] for r in exact.groupBy("index_code").agg(F.count_distinct("RECORDED_DATE")).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n, (code, got[code], n)


def test_volume_quantiles_meet_the_rank_rule(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {r.index_code: (r.median_volume, r.p95_volume) for r in queries.approx_volume_quantiles_query(spark, folder).collect()}
    values = defaultdict(list)
    for r in queries.latest_landed_quotes_query(spark, folder).select("index_code", "MACHED_VOLUME").collect():
        v = r.MACHED_VOLUME
        if v is not None and v == v:
            values[r.index_code].append(v)
    assert set(got) == set(values)
    for code, vs in values.items():
        n = len(vs)
        for q, answer in zip((0.5, 0.95), got[code]):
            assert answer in vs
            at_most = sum(1 for v in vs if v <= answer) / n
            at_least = sum(1 for v in vs if v >= answer) / n
            assert at_most >= q - 0.01 and at_least >= 1 - q - 0.01, (code, q, answer)
