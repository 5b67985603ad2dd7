"""Streams over inputs split into several files, stopped and restarted from their checkpoints,
must end with the batch result."""

import os
import tempfile

import pyarrow.parquet as pq

from quoteflow.operators import notices
from quoteflow.operators.clean import clean_quotes
from quoteflow.plans import jobs
from quoteflow.sources import warehouse_files
from quoteflow.streaming import common
from quoteflow.streaming import jobs as sjobs

from .compare import diff, same_multiset


def _split(table_path: str, name: str, parts: int, reverse: bool = True) -> tuple[str, list[str]]:
    """Write the table's rows into ``parts`` files, latest rows first, so versions arrive out of order."""
    t = pq.read_table(table_path)
    order = sorted(range(t.num_rows), key=lambda i: i % parts, reverse=reverse)
    t = t.take(order)
    folder = tempfile.mkdtemp(prefix="stream-in-")
    files = []
    size = -(-t.num_rows // parts)
    for k in range(parts):
        path = os.path.join(folder, f"{name}-{k:03d}.parquet")
        files.append(path)
        pq.write_table(t.slice(k * size, size), path)
    return folder, files


def _stage(files, into, upto):
    """Make the first ``upto`` files visible in the stream's input folder."""
    for f in files[:upto]:
        target = os.path.join(into, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def _run_in_two_parts(spark, name, source_path, start):
    src, files = _split(source_path, name, 4)
    live = tempfile.mkdtemp(prefix="stream-live-")
    schema = spark.read.parquet(source_path).schema
    work = tempfile.mkdtemp(prefix="stream-work-")
    for upto in (2, 4):
        _stage(files, live, upto)
        stream = common.table_stream(spark, live, name, schema, max_files_per_trigger=1)
        common.run_until_done(start(stream, work))
    return work


def test_clean_landings_restart(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "landed_quotes.parquet")
    work = _run_in_two_parts(spark, "landed_quotes", path, lambda s, w: sjobs.start_clean_landings(s, f"{w}/sink", f"{w}/cp"))
    got = [tuple(r) for r in spark.read.parquet(f"{work}/sink").collect()]
    want = [tuple(r) for r in clean_quotes(spark.read.parquet(path)).collect()]
    assert same_multiset(got, want), diff(got, want)


def test_changed_days_and_dedup_restart(spark, data_root):
    lq = os.path.join(data_root, "sf0.001", "landed_quotes.parquet")
    work = _run_in_two_parts(spark, "landed_quotes", lq, lambda s, w: sjobs.start_changed_days(s, f"{w}/sink", f"{w}/cp"))
    from pyspark.sql.types import _parse_datatype_string

    log = common.read_batches(spark, f"{work}/sink", _parse_datatype_string("index_code string, batch_date date, versions bigint, last_landed timestamp"))
    got = [tuple(r) for r in common.latest_per_key(log, ["index_code", "batch_date"]).collect()]
    from pyspark.sql import functions as F

    from quoteflow.functions.dates import file_batch_date

    landings = spark.read.parquet(lq).select("index_code", "object_key", "landed_at").distinct().withColumn("d", file_batch_date(F.col("object_key")))
    want = [tuple(r) for r in landings.where("d is not null").groupBy("index_code", "d").agg(F.count("*"), F.max("landed_at")).collect()]
    assert same_multiset(got, want), diff(got, want)

    an = os.path.join(data_root, "sf0.001", "arrival_notices.parquet")
    work = _run_in_two_parts(spark, "arrival_notices", an, lambda s, w: sjobs.start_dedup_notices(s, f"{w}/sink", f"{w}/cp"))
    log = common.read_batches(spark, f"{work}/sink", _parse_datatype_string("message_id string, first_notice_id bigint, first_received timestamp"))
    got = [tuple(r) for r in common.latest_per_key(log, ["message_id"]).collect()]
    records, _ = notices.unwrap_notifications(spark.read.parquet(an))
    want = [tuple(r)[:3] for r in notices.arrival_dedup(records).collect()]
    assert same_multiset(got, want), diff(got, want)


def test_load_on_arrival_restart_equals_batch_load(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    history = spark.read.parquet(os.path.join(folder, "index_history.parquet"))
    landed = spark.read.parquet(os.path.join(folder, "landed_quotes.parquet"))

    batch_work = tempfile.mkdtemp(prefix="batch-load-")
    jobs.seed_warehouse(history, f"{batch_work}/wh")
    want, _, _ = jobs.load_cleaned_days(spark, landed, f"{batch_work}/wh", batch_work, "1900-01-01", "2099-12-31")
    want = [tuple(r) for r in want.collect()]

    stream_wh = tempfile.mkdtemp(prefix="stream-wh-") + "/wh"
    jobs.seed_warehouse(history, stream_wh)
    work = _run_in_two_parts(
        spark, "landed_quotes", os.path.join(folder, "landed_quotes.parquet"), lambda s, w: sjobs.start_load_on_arrival(s, stream_wh, w, f"{w}/cp")
    )
    got = [tuple(r) for r in warehouse_files.read_table(spark, stream_wh).collect()]
    assert same_multiset(got, want), diff(got, want)


def test_arrival_streams_equal_batch(spark, data_root):
    from pyspark.sql import functions as F
    from pyspark.sql.types import _parse_datatype_string

    folder = os.path.join(data_root, "sf0.001")
    an = os.path.join(folder, "arrival_notices.parquet")
    catalog = spark.read.parquet(os.path.join(folder, "index_catalog.parquet"))
    records, rejects = notices.unwrap_notifications(spark.read.parquet(an))
    accepted = notices.filter_arrivals(records, catalog)

    work = _run_in_two_parts(spark, "arrival_notices", an, lambda s, w: sjobs.start_arrivals(s, catalog, f"{w}/sink", f"{w}/cp"))
    got = [tuple(r) for r in common.read_batches(spark, f"{work}/sink/records", accepted.schema).drop("batch_id").collect()]
    want = [tuple(r) for r in accepted.collect()]
    assert same_multiset(got, want), diff(got, want)
    got = [tuple(r) for r in common.read_batches(spark, f"{work}/sink/rejects", rejects.schema).drop("batch_id").collect()]
    want = [tuple(r) for r in rejects.collect()]
    assert same_multiset(got, want), diff(got, want)

    work = _run_in_two_parts(spark, "arrival_notices", an, lambda s, w: sjobs.start_hourly_arrivals(s, catalog, f"{w}/sink", f"{w}/cp"))
    log = common.read_batches(spark, f"{work}/sink", _parse_datatype_string("index_code string, window_start timestamp, message_id string, records bigint"))
    per_msg = common.latest_per_key(log, ["index_code", "window_start", "message_id"])
    got = [tuple(r) for r in per_msg.groupBy("index_code", "window_start").agg(F.sum("records").cast("long"), F.count("*")).collect()]
    hour = F.date_trunc("hour", "event_time")
    want = [tuple(r) for r in accepted.groupBy("index_code", hour.alias("w")).agg(F.count("*"), F.count_distinct("message_id")).collect()]
    assert same_multiset(got, want), diff(got, want)


def test_extract_pages_stream_equals_batch(spark, data_root):
    from quoteflow.operators import html_tables

    qp = os.path.join(data_root, "sf0.001", "quote_pages.parquet")
    work = _run_in_two_parts(spark, "quote_pages", qp, lambda s, w: sjobs.start_extract_pages(s, f"{w}/sink", f"{w}/cp"))
    parsed = html_tables.read_pages(spark.read.parquet(qp))
    rows, rejects = html_tables.extract_rows(parsed), html_tables.page_rejects(parsed)
    got = [tuple(r) for r in common.read_batches(spark, f"{work}/sink/rows", rows.schema).drop("batch_id").collect()]
    want = [tuple(r) for r in rows.collect()]
    assert same_multiset(got, want), diff(got, want)
    got = [tuple(r) for r in common.read_batches(spark, f"{work}/sink/rejects", rejects.schema).drop("batch_id").collect()]
    want = [tuple(r) for r in rejects.collect()]
    assert same_multiset(got, want), diff(got, want)
