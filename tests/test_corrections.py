"""Non-finite values in reconciliation, spans beyond a thousand, script text, and streams over odd inputs."""

import math

from pyspark.sql import functions as F

from quoteflow.operators.html_parser import read_quote_table
from quoteflow.operators.warehouse import values_match
from quoteflow.plans import queries
from quoteflow.streaming.common import run_until_done, table_stream
from quoteflow.streaming.jobs import start_load_on_arrival
from quoteflow.plans.jobs import seed_warehouse
from quoteflow.sources import warehouse_files


def test_non_finite_values_only_match_themselves(spark):
    nan, inf = math.nan, math.inf
    rows = [(nan, nan, True), (nan, 1.0, False), (inf, 1.0, False), (inf, inf, True), (inf, -inf, False), (None, None, True), (None, nan, False), (1.0, 1.0 + 1e-12, True), (1.0, 1.1, False)]
    found = spark.createDataFrame(rows, "a double, b double, same boolean").select(values_match(F.col("a"), F.col("b")).alias("x"), "same").collect()
    assert all(r["x"] == r["same"] for r in found)


def test_row_span_covers_every_row():
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(1, 1500))
    page = f"<table id='q'><tbody><tr><td rowspan='1500'>first</td><td>0<script>var x = 1;</script></td></tr>{rows}</tbody></table>"
    _, _, _, body = read_quote_table(page, "q")
    assert body == [["first", str(i)] for i in range(1500)]


def test_building_a_query_runs_no_shuffle(spark, data_root):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building")
    queries.landing_rejects_query(spark, f"{data_root}/sf0.001")
    jobs = tracker.getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs) <= 1  # the table's schema


def test_load_on_arrival_reads_parts_and_survives_undated_files(spark, data_root, tmp_path):
    landed = spark.read.parquet(f"{data_root}/sf0.001/landed_quotes.parquet")
    undated = landed.where("not object_key rlike '[0-9]{8}[.]csv$'").coalesce(1)
    assert undated.count() > 0
    undated.write.parquet(f"{tmp_path}/live/landed_quotes.parquet")
    history = spark.read.parquet(f"{data_root}/sf0.001/index_history.parquet")
    seed_warehouse(history, f"{tmp_path}/warehouse")
    run = lambda: run_until_done(start_load_on_arrival(table_stream(spark, f"{tmp_path}/live", "landed_quotes", landed.schema), f"{tmp_path}/warehouse", f"{tmp_path}/work", f"{tmp_path}/checkpoint"))
    run()
    assert warehouse_files.read_table(spark, f"{tmp_path}/warehouse").count() == history.count()
    landed.repartition(3).write.mode("append").parquet(f"{tmp_path}/live/landed_quotes.parquet")
    run()
    rejects = spark.read.parquet(f"{tmp_path}/work/rejects")
    assert rejects.count() > 0
