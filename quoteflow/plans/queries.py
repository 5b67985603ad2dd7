"""Named queries over a folder of tables (``{folder}/{table}.parquet``).

Each function takes ``(spark, folder)`` and returns a DataFrame. Queries that
write (zones, the warehouse, JDBC tables) do so under a new folder of the
session's work root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.dates import landing_stamp, parse_date
from quoteflow.functions.dates import request_stamp as request_stamp_fn
from quoteflow.functions.numbers import change_percent as change_percent_fn
from quoteflow.functions.numbers import change_value as change_value_fn
from quoteflow.functions.numbers import parse_double as parse_double_fn
from quoteflow.functions.text import normalize_cell as normalize_cell_fn
from quoteflow.operators import day_audits, html_tables, load_requests, notices, raw_zone, warehouse
from quoteflow.operators.clean import clean_quotes as clean_quotes_op
from quoteflow.plans import jobs
from quoteflow.schemas import PLAIN_NUMBER_COLUMNS, RAW_COLUMNS, WAREHOUSE_COLUMNS
from quoteflow.session import fresh_dir, read_table
from quoteflow.sources import mysql_script, warehouse_files

# The load window of the warehouse queries, both ends included.
WINDOW_START = "2020-01-01"
WINDOW_END = "2022-12-31"

# The index that others are compared with.
MAIN_INDEX = "MKTALL"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ------------------------------------------------------------- scalar parsing


def _distinct_texts(spark, folder, columns) -> DataFrame:
    lq = _t(spark, folder, "landed_quotes")
    texts = F.explode(F.array(*[F.col(c) for c in columns]))
    return lq.select(texts.alias("text")).where(F.col("text").isNotNull()).distinct()


def parse_date_query(spark, folder):
    return _distinct_texts(spark, folder, ["RECORDED_DATE"]).select("text", parse_date(F.col("text")).alias("parsed"))


def parse_double_query(spark, folder):
    cols = ["CLOSE_PRICE", *PLAIN_NUMBER_COLUMNS]
    return _distinct_texts(spark, folder, cols).select("text", parse_double_fn(F.col("text")).alias("parsed"))


def change_value_query(spark, folder):
    return _distinct_texts(spark, folder, ["INDEX_CHANGE"]).select("text", change_value_fn(F.col("text")).alias("value"))


def change_percent_query(spark, folder):
    return _distinct_texts(spark, folder, ["INDEX_CHANGE"]).select("text", change_percent_fn(F.col("text")).alias("percent"))


def normalize_cell_query(spark, folder):
    return _distinct_texts(spark, folder, RAW_COLUMNS).select(
        F.col("text").alias("raw"), normalize_cell_fn(F.col("text")).alias("normalized")
    )


def landing_stamp_query(spark, folder):
    return _distinct_texts(spark, folder, ["RECORDED_DATE"]).select("text", landing_stamp(F.col("text")).alias("stamp"))


def clean_quotes_query(spark, folder):
    return clean_quotes_op(_t(spark, folder, "landed_quotes"))


# ------------------------------------------------------------------ raw zone


def scan_raw_query(spark, folder):
    return raw_zone.current_raw_zone(_t(spark, folder, "landed_quotes"))


def first_row_value_query(spark, folder):
    return raw_zone.first_row_value(raw_zone.current_raw_zone(_t(spark, folder, "landed_quotes")))


def landing_rejects_query(spark, folder):
    return raw_zone.landing_rejects(raw_zone.clean_current_zone(_t(spark, folder, "landed_quotes")))


def misnamed_landings_query(spark, folder):
    return raw_zone.misnamed_landings(raw_zone.clean_current_zone(_t(spark, folder, "landed_quotes")))


def landing_delay_query(spark, folder):
    return raw_zone.landing_delay(_t(spark, folder, "landed_quotes"))


def latest_landed_quotes_query(spark, folder):
    return raw_zone.latest_landed_quotes(_t(spark, folder, "landed_quotes"))


def quote_revisions_query(spark, folder):
    return raw_zone.quote_revisions(_t(spark, folder, "landed_quotes"))


def approx_distinct_dates_query(spark, folder):
    cleaned = clean_quotes_op(_t(spark, folder, "landed_quotes"))
    return cleaned.groupBy("index_code").agg(F.approx_count_distinct("RECORDED_DATE", 0.01).cast("double").alias("approx_dates"))


def approx_volume_quantiles_query(spark, folder):
    return warehouse.approx_volume_quantiles(raw_zone.latest_landed_quotes(_t(spark, folder, "landed_quotes")))


def monthly_ohlc_query(spark, folder):
    return warehouse.monthly_ohlc(raw_zone.latest_landed_quotes(_t(spark, folder, "landed_quotes")))


def out_of_listing_rows_query(spark, folder):
    latest = raw_zone.latest_landed_quotes(_t(spark, folder, "landed_quotes"))
    return warehouse.out_of_listing_rows(latest, _t(spark, folder, "index_catalog"))


# ---------------------------------------------------------- cleaned zone/load


def clean_raw_zone_query(spark, folder):
    out, _ = jobs.clean_raw_zone(spark, _t(spark, folder, "landed_quotes"), fresh_dir(spark, "cleaned"))
    return out


def write_cleaned_query(spark, folder, fmt: str = "csv"):
    """The cleaned zone written as headed CSV (Parquet is the default elsewhere) and read back."""
    out, _ = jobs.clean_raw_zone(spark, _t(spark, folder, "landed_quotes"), fresh_dir(spark, "cleaned-csv"), fmt=fmt)
    return out


def scan_cleaned_query(spark, folder):
    root = fresh_dir(spark, "cleaned")
    jobs.clean_raw_zone(spark, _t(spark, folder, "landed_quotes"), root)
    from quoteflow.sources.zones import read_cleaned_zone

    return read_cleaned_zone(spark, root, WINDOW_START, WINDOW_END)


def _incoming(spark, folder) -> DataFrame:
    """Cleaned current-zone rows whose batch date lies in the load window."""
    cz = raw_zone.clean_current_zone(_t(spark, folder, "landed_quotes"))
    return cz.where(F.col("batch_date").isNotNull() & warehouse.in_window(F.col("batch_date"), WINDOW_START, WINDOW_END))


def union_batches_query(spark, folder):
    return _incoming(spark, folder).select(*WAREHOUSE_COLUMNS)


def load_row_count_query(spark, folder):
    return warehouse.load_row_count(_incoming(spark, folder))


def delete_dates_query(spark, folder):
    return warehouse.delete_dates(_t(spark, folder, "index_history"), WINDOW_START, WINDOW_END).select(*WAREHOUSE_COLUMNS)


def replace_dates_query(spark, folder):
    return warehouse.replace_dates(_t(spark, folder, "index_history"), _incoming(spark, folder), WINDOW_START, WINDOW_END)


def _seeded_warehouse(spark, folder) -> tuple[str, str]:
    work = fresh_dir(spark, "load")
    path = f"{work}/warehouse"
    jobs.seed_warehouse(_t(spark, folder, "index_history"), path)
    return work, path


def load_cleaned_days_query(spark, folder):
    work, path = _seeded_warehouse(spark, folder)
    out, _, _ = jobs.load_cleaned_days(spark, _t(spark, folder, "landed_quotes"), path, work, WINDOW_START, WINDOW_END)
    return out


def backfill_query(spark, folder):
    work, path = _seeded_warehouse(spark, folder)
    out, _, _ = jobs.load_cleaned_days(
        spark, _t(spark, folder, "landed_quotes"), path, work, WINDOW_START, WINDOW_END, on_missing="skip", write_cleaned_zone=True
    )
    return out


# --------------------------------------------------------------- warehouse


def preview_query(spark, folder):
    return warehouse.preview(_t(spark, folder, "index_history"), 20)


def warehouse_duplicates_query(spark, folder):
    return warehouse.warehouse_duplicates(_t(spark, folder, "index_history"))


def ohlc_violations_query(spark, folder):
    return warehouse.ohlc_violations(_t(spark, folder, "index_history"))


def change_consistency_query(spark, folder):
    return warehouse.change_consistency(_t(spark, folder, "index_history"))


def warehouse_gaps_query(spark, folder):
    return warehouse.warehouse_gaps(_t(spark, folder, "index_history"))


def reconcile_history_vs_landed_query(spark, folder):
    latest = raw_zone.latest_landed_quotes(_t(spark, folder, "landed_quotes"))
    return warehouse.reconcile(_t(spark, folder, "index_history"), latest)


def index_coverage_query(spark, folder):
    return warehouse.index_coverage(
        _t(spark, folder, "index_catalog"),
        _t(spark, folder, "index_history"),
        _t(spark, folder, "landed_quotes"),
        _t(spark, folder, "quote_pages"),
    )


# ----------------------------------------------------------- load requests


def _resolved_runs(spark, folder):
    return load_requests.resolve_windows(spark, _t(spark, folder, "load_runs"))


def business_date_query(spark, folder):
    return load_requests.with_business_date(spark, _t(spark, folder, "load_runs")).select("run_id", "business_date")


def date_spine_query(spark, folder):
    return load_requests.date_spine(_resolved_runs(spark, folder)).select("run_id", "batch_date")


def format_date_query(spark, folder):
    return load_requests.format_dates(_resolved_runs(spark, folder))


def zone_path_query(spark, folder):
    paths = load_requests.zone_paths(_resolved_runs(spark, folder), _t(spark, folder, "index_catalog"))
    return paths.select("run_id", "index_code", "batch_date", "raw_path", "cleaned_path")


def missing_day_files_query(spark, folder):
    paths = load_requests.zone_paths(_resolved_runs(spark, folder), _t(spark, folder, "index_catalog"))
    return load_requests.missing_day_files(paths, _t(spark, folder, "landed_quotes"))


def replay_load_runs_query(spark, folder):
    final, outcome = load_requests.replay_load_runs(
        spark,
        _t(spark, folder, "load_runs"),
        _t(spark, folder, "landed_quotes"),
        _t(spark, folder, "index_history"),
        _t(spark, folder, "index_catalog"),
    )
    outcome.write.mode("overwrite").parquet(fresh_dir(spark, "replay-outcomes"))
    return final


# -------------------------------------------------------------- payloads


def land_payloads_query(spark, folder):
    out, _ = jobs.land_payloads(spark, _t(spark, folder, "quote_payloads"), fresh_dir(spark, "raw-payloads"))
    return out


# --------------------------------------------------------------- notices


def unwrap_notifications_query(spark, folder):
    records, _ = notices.unwrap_notifications(_t(spark, folder, "arrival_notices"))
    return records


def notice_rejects_query(spark, folder):
    _, rejects = notices.unwrap_notifications(_t(spark, folder, "arrival_notices"))
    return rejects


def filter_arrivals_query(spark, folder):
    records, _ = notices.unwrap_notifications(_t(spark, folder, "arrival_notices"))
    return notices.filter_arrivals(records, _t(spark, folder, "index_catalog"))


def arrival_dedup_query(spark, folder):
    records, _ = notices.unwrap_notifications(_t(spark, folder, "arrival_notices"))
    return notices.arrival_dedup(records)


def arrival_trigger_query(spark, folder):
    return notices.arrival_trigger(filter_arrivals_query(spark, folder))


# ----------------------------------------------------------------- pages


def _parsed_pages(spark, folder):
    return html_tables.read_pages(_t(spark, folder, "quote_pages"))


def html_find_table_query(spark, folder):
    return html_tables.html_find_table(html_tables.read_pages(_t(spark, folder, "quote_pages"), keep=["page_id"], markup=True, rows=False))


def html_table_rows_query(spark, folder):
    return html_tables.html_table_rows(html_tables.read_pages(_t(spark, folder, "quote_pages"), keep=["page_id"]))


def upper_cells_query(spark, folder):
    return html_tables.upper_cells(html_table_rows_query(spark, folder))


def drop_by_header_query(spark, folder):
    rows = html_tables.upper_table(html_table_rows_query(spark, folder))
    return html_tables.drop_by_header(rows)


def name_by_position_query(spark, folder):
    named, _ = html_tables.name_by_position(drop_by_header_query(spark, folder))
    return named


def extract_quotes_query(spark, folder):
    return html_tables.extract_rows(_parsed_pages(spark, folder))


def page_rejects_query(spark, folder):
    return html_tables.page_rejects(html_tables.read_pages(_t(spark, folder, "quote_pages"), rows=False))


def filter_date_range_query(spark, folder):
    rows = html_tables.extract_rows(_parsed_pages(spark, folder), keep=["range_text"])
    return html_tables.filter_date_range(rows)


def request_stamp_query(spark, folder):
    return _t(spark, folder, "quote_pages").select("page_id", request_stamp_fn(F.col("range_text")).alias("request_stamp"))


def extract_and_land_query(spark, folder):
    out, _, _ = jobs.extract_and_land(spark, _t(spark, folder, "quote_pages"), fresh_dir(spark, "raw-pages"))
    return out


def write_snapshot_query(spark, folder):
    return jobs.write_snapshot(spark, _t(spark, folder, "quote_pages"), fresh_dir(spark, "snapshots"))


def land_raw_query(spark, folder):
    out, _ = jobs.land_raw(spark, _t(spark, folder, "landed_quotes"), fresh_dir(spark, "raw-relanded"))
    return out


# ------------------------------------------------------------------- JDBC


# -------------------------------------------------------------- streaming


def _stream(spark, folder, table):
    from quoteflow.streaming.common import table_stream

    return table_stream(spark, folder, table, _t(spark, folder, table).schema)


def stream_clean_landings_query(spark, folder):
    from quoteflow.streaming.common import run_until_done
    from quoteflow.streaming.jobs import start_clean_landings

    work = fresh_dir(spark, "stream-clean")
    run_until_done(start_clean_landings(_stream(spark, folder, "landed_quotes"), f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def stream_extract_pages_query(spark, folder):
    from quoteflow.streaming.common import read_batches, run_until_done
    from quoteflow.streaming.jobs import start_extract_pages

    work = fresh_dir(spark, "stream-pages")
    run_until_done(start_extract_pages(_stream(spark, folder, "quote_pages"), f"{work}/sink", f"{work}/checkpoint"))
    schema = html_tables.extract_rows(html_tables.read_pages(_t(spark, folder, "quote_pages").limit(0))).schema
    return read_batches(spark, f"{work}/sink/rows", schema).drop("batch_id")


def stream_arrivals_query(spark, folder):
    from quoteflow.streaming.common import read_batches, run_until_done
    from quoteflow.streaming.jobs import start_arrivals

    work = fresh_dir(spark, "stream-arrivals")
    catalog = _t(spark, folder, "index_catalog")
    run_until_done(start_arrivals(_stream(spark, folder, "arrival_notices"), catalog, f"{work}/sink", f"{work}/checkpoint"))
    schema = filter_arrivals_query(spark, folder).schema
    return read_batches(spark, f"{work}/sink/records", schema).drop("batch_id")


def stream_changed_days_query(spark, folder):
    from quoteflow.streaming.common import latest_per_key, read_batches, run_until_done
    from quoteflow.streaming.jobs import start_changed_days

    work = fresh_dir(spark, "stream-days")
    run_until_done(start_changed_days(_stream(spark, folder, "landed_quotes"), f"{work}/sink", f"{work}/checkpoint"))
    schema = "index_code string, batch_date date, versions bigint, last_landed timestamp"
    from pyspark.sql.types import _parse_datatype_string

    log = read_batches(spark, f"{work}/sink", _parse_datatype_string(schema))
    return latest_per_key(log, ["index_code", "batch_date"])


def stream_dedup_notices_query(spark, folder):
    from pyspark.sql.types import _parse_datatype_string

    from quoteflow.streaming.common import latest_per_key, read_batches, run_until_done
    from quoteflow.streaming.jobs import start_dedup_notices

    work = fresh_dir(spark, "stream-dedup")
    run_until_done(start_dedup_notices(_stream(spark, folder, "arrival_notices"), f"{work}/sink", f"{work}/checkpoint"))
    log = read_batches(spark, f"{work}/sink", _parse_datatype_string("message_id string, first_notice_id bigint, first_received timestamp"))
    return latest_per_key(log, ["message_id"])


def stream_hourly_arrivals_query(spark, folder):
    from pyspark.sql.types import _parse_datatype_string

    from quoteflow.streaming.common import latest_per_key, read_batches, run_until_done
    from quoteflow.streaming.jobs import start_hourly_arrivals

    work = fresh_dir(spark, "stream-hourly")
    catalog = _t(spark, folder, "index_catalog")
    run_until_done(start_hourly_arrivals(_stream(spark, folder, "arrival_notices"), catalog, f"{work}/sink", f"{work}/checkpoint"))
    log = read_batches(spark, f"{work}/sink", _parse_datatype_string("index_code string, window_start timestamp, message_id string, records bigint"))
    per_msg = latest_per_key(log, ["index_code", "window_start", "message_id"])
    return per_msg.groupBy("index_code", "window_start").agg(
        F.sum("records").cast("long").alias("records"), F.count(F.lit(1)).alias("messages")
    )


def load_on_arrival_query(spark, folder):
    from quoteflow.streaming.common import run_until_done
    from quoteflow.streaming.jobs import start_load_on_arrival

    work, path = _seeded_warehouse(spark, folder)
    run_until_done(start_load_on_arrival(_stream(spark, folder, "landed_quotes"), path, work, f"{work}/checkpoint"))
    return warehouse_files.read_table(spark, path)


def daily_refresh_query(spark, folder):
    work, path = _seeded_warehouse(spark, folder)
    out, _, _, _ = jobs.daily_refresh(spark, _t(spark, folder, "quote_pages"), path, work)
    return out


def replay_load_outcomes_query(spark, folder):
    """Per load request of the replay: applied, applied with skipped days, refused or empty window."""
    _, outcome = load_requests.replay_load_runs(
        spark,
        _t(spark, folder, "load_runs"),
        _t(spark, folder, "landed_quotes"),
        _t(spark, folder, "index_history"),
        _t(spark, folder, "index_catalog"),
    )
    return outcome


# ------------------------------------------------------- series and day audits


def _latest(spark, folder) -> DataFrame:
    return raw_zone.latest_landed_quotes(_t(spark, folder, "landed_quotes"))


def warehouse_gap_fill_query(spark, folder):
    landed = _t(spark, folder, "landed_quotes")
    dates = landed.select(parse_date(F.col("RECORDED_DATE")).alias("recorded_date")).where(F.col("recorded_date").isNotNull())
    return day_audits.warehouse_gap_fill(_t(spark, folder, "index_history"), dates, raw_zone.current_raw_zone(landed))


def page_fetch_gaps_query(spark, folder):
    return day_audits.page_fetch_gaps(_t(spark, folder, "index_catalog"), _t(spark, folder, "quote_pages"))


def load_rejects_by_reason_query(spark, folder):
    zone = clean_quotes_op(raw_zone.current_raw_zone(_t(spark, folder, "landed_quotes"), with_version=True))
    rejects = raw_zone.landing_rejects(zone, keep=["landed_at"])
    return day_audits.load_rejects_by_reason(_resolved_runs(spark, folder), _t(spark, folder, "index_catalog"), rejects)


def page_layouts_query(spark, folder):
    return html_tables.page_layouts(_parsed_pages(spark, folder))


def refresh_report_query(spark, folder):
    path = fresh_dir(spark, "parsed-pages")
    _parsed_pages(spark, folder).write.parquet(path)
    return html_tables.refresh_report(spark.read.parquet(path))


def mysql_load_script_query(spark, folder):
    incoming = _incoming(spark, folder)
    accepted, _ = warehouse.split_incoming(incoming)
    return mysql_script.load_script(accepted, incoming)


# ------------------------------------------------------------ warehouse repair


def load_announced_files_query(spark, folder):
    _, path = _seeded_warehouse(spark, folder)
    landed, arrived = _t(spark, folder, "landed_quotes"), _t(spark, folder, "arrival_notices")
    out, _ = jobs.load_announced_files(spark, landed, arrived, _t(spark, folder, "index_catalog"), path)
    return out


def repair_warehouse_query(spark, folder):
    _, path = _seeded_warehouse(spark, folder)
    out, _ = jobs.repair_warehouse(spark, _t(spark, folder, "landed_quotes"), path)
    return out


def recover_lost_days_query(spark, folder):
    work, path = _seeded_warehouse(spark, folder)
    tables = (_t(spark, folder, name) for name in ("landed_quotes", "quote_payloads", "quote_pages"))
    out, _ = jobs.recover_lost_days(spark, *tables, path, work)
    return out
