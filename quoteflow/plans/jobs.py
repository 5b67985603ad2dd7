"""Jobs of the pipeline: extract, land, clean and load, each one Spark plan per stage.

Every job takes its inputs as DataFrames and its locations as arguments. Writes
happen from the executors; the driver only sees counts and small lists whose
size is bounded by the number of days in a window.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.dates import landing_stamp, parse_date, request_stamp
from quoteflow.operators.clean import clean_quotes
from quoteflow.operators.html_tables import extract_rows, page_rejects, read_pages
from quoteflow.operators.notices import filter_arrivals, unwrap_notifications
from quoteflow.operators.payloads import decode_documents, document_rows
from quoteflow.operators.raw_zone import current_raw_zone, latest_landed_quotes
from quoteflow.operators.warehouse import in_window, repair_days, split_incoming
from quoteflow.schemas import RAW_COLUMNS, WAREHOUSE_COLUMNS
from quoteflow.sources import partition_files, warehouse_files, zones

log = logging.getLogger(__name__)


class MissingDaysError(RuntimeError):
    """A fail-mode load found window days without a raw file; nothing was written."""


def _latest_source_per_group(rows: DataFrame, group: list[str], rank: list[str]) -> DataFrame:
    """Rows of the greatest ``rank`` tuple within each group (partial ``max``, then a semi join)."""
    best = rows.groupBy(*group).agg(F.max(F.struct(*rank)).alias("w"))
    best = best.select(*group, *[F.col(f"w.{c}").alias(c) for c in rank])
    return rows.join(best, group + rank, "left_semi")


def latest_page_rows(rows: DataFrame, group: list[str]) -> DataFrame:
    """Extracted rows of each group's latest fetched page that has any (ties: greatest page id)."""
    return _latest_source_per_group(rows, group, ["fetched_at", "page_id"])


# ---------------------------------------------------------------- extraction


def extract_quotes(pages: DataFrame, table_id: str | None = None, keep: list[str] | None = None):
    """Raw quote rows of every page and the page rejects, from one read of the pages.

    The parsed pages are persisted because both outputs use them.
    """
    from quoteflow.schemas import DEFAULT_TABLE_ID

    parsed = read_pages(pages, table_id or DEFAULT_TABLE_ID).persist()
    return extract_rows(parsed, keep=keep), page_rejects(parsed), parsed


def extract_and_land(spark: SparkSession, pages: DataFrame, raw_root: str):
    """Extract all pages and land rows under (index_code, record date), the latest fetch winning.

    Returns (zone read back, row rejects, page rejects).
    """
    rows, rejected_pages, _ = extract_quotes(pages, keep=["index_code", "fetched_at"])
    dated = rows.withColumn("batch_date", parse_date(F.col("RECORDED_DATE")))
    row_rejects = dated.where(F.col("batch_date").isNull())
    good = dated.where(F.col("batch_date").isNotNull())
    kept = _latest_source_per_group(good, ["index_code", "batch_date"], ["fetched_at", "page_id"])
    out_cols = ["page_id", "row_idx", *RAW_COLUMNS]
    partition_files.write_partitions(kept.select(*out_cols, "index_code", "batch_date"), raw_root, ["index_code", "batch_date"])
    data = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("row_idx", T.IntegerType())] + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    part = T.StructType([T.StructField("index_code", T.StringType()), T.StructField("batch_date", T.DateType())])
    back = partition_files.read_partitions(spark, raw_root, data, part)
    return back.select("index_code", "batch_date", *out_cols), row_rejects, rejected_pages


def write_snapshot(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Save each scrape's rows under its requested date stamp, placeholder rows included.

    Per (index_code, request_stamp) the latest fetch wins, as a rerun overwrites
    the snapshot. Returns the snapshot read back.
    """
    return snapshot_rows(spark, extract_rows(read_pages(pages), keep=["index_code", "fetched_at", "range_text"]), root)


def snapshot_rows(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write extracted rows (with index_code, fetched_at and range_text) as ``write_snapshot`` does."""
    stamped = rows.withColumn("request_stamp", request_stamp(F.col("range_text")))
    kept = _latest_source_per_group(stamped, ["index_code", "request_stamp"], ["fetched_at", "page_id"])
    cols = ["page_id", "row_idx", *RAW_COLUMNS]
    partition_files.write_partitions(kept.select(*cols, "index_code", "request_stamp"), root, ["index_code", "request_stamp"])
    data = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("row_idx", T.IntegerType())] + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    part = T.StructType([T.StructField("index_code", T.StringType()), T.StructField("request_stamp", T.StringType())])
    back = partition_files.read_partitions(spark, root, data, part)
    request_date = F.when(F.col("request_stamp").rlike("^[0-9]{8}$"), F.try_to_date(F.col("request_stamp"), "ddMMyyyy"))
    return back.select("index_code", "request_stamp", request_date.alias("request_date"), *cols)


def land_payloads(spark: SparkSession, payloads: DataFrame, raw_root: str):
    """Decode payloads and land each as one headed CSV named after its first row's date.

    The latest request per object key wins. Returns (landed rows read back, rejects).
    """
    decoded = decode_documents(payloads)
    rows = document_rows(decoded, ["payload_id", "index_code", "requested_at", "http_status"])
    first = rows.where(F.col("row_idx") == 0).select("payload_id", landing_stamp(F.col("RECORDED_DATE")).alias("stamp"))
    keyed = rows.join(first.where(F.col("stamp").isNotNull()), "payload_id")
    keyed = keyed.withColumn("object_key", F.concat(F.lit("stg_"), F.lower("index_code"), F.lit("_history/"), F.col("stamp"), F.lit(".csv")))
    no_first = (
        decoded.where(F.col("reject_reason").isNull())
        .join(first.where(F.col("stamp").isNotNull()), "payload_id", "left_anti")
        .select("payload_id", "http_status", F.lit("no_first_date").alias("reason"))
    )
    rejects = decoded.where(F.col("reject_reason").isNotNull()).select(
        "payload_id", "http_status", F.col("reject_reason").alias("reason")
    ).unionByName(no_first)
    kept = _latest_source_per_group(keyed, ["object_key"], ["requested_at", "payload_id"])
    cols = ["payload_id", "index_code", "row_idx", *RAW_COLUMNS]
    partition_files.write_partitions(kept.select(*cols, "object_key"), raw_root, ["object_key"])
    data = T.StructType(
        [T.StructField("payload_id", T.LongType()), T.StructField("index_code", T.StringType()), T.StructField("row_idx", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    )
    back = partition_files.read_partitions(spark, raw_root, data, T.StructType([T.StructField("object_key", T.StringType())]))
    return back.select("object_key", *cols), rejects


def land_raw(spark: SparkSession, landed: DataFrame, raw_root: str):
    """Re-land the current raw zone under each row's own record date, the latest file winning.

    Returns (zone read back, rejects without a record date).
    """
    cur = current_raw_zone(landed, with_version=True).drop("batch_date")
    dated = cur.withColumn("batch_date", parse_date(F.col("RECORDED_DATE")))
    rejects = dated.where(F.col("batch_date").isNull())
    good = dated.where(F.col("batch_date").isNotNull())
    kept = _latest_source_per_group(good, ["index_code", "batch_date"], ["landed_at", "object_key"])
    cols = ["object_key", "line_no", *RAW_COLUMNS]
    partition_files.write_partitions(kept.select(*cols, "index_code", "batch_date"), raw_root, ["index_code", "batch_date"])
    data = T.StructType([T.StructField("object_key", T.StringType()), T.StructField("line_no", T.IntegerType())] + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    part = T.StructType([T.StructField("index_code", T.StringType()), T.StructField("batch_date", T.DateType())])
    back = partition_files.read_partitions(spark, raw_root, data, part)
    return back.select("index_code", "batch_date", *cols), rejects


# ------------------------------------------------------------------ cleaning


def clean_raw_zone(spark: SparkSession, landed: DataFrame, cleaned_root: str, fmt: str = "parquet", start=None, end=None):
    """Clean the current raw zone into the cleaned zone, partitioned by batch date.

    Files without a dated name are rejected whole. With a window, only its batch
    dates are cleaned and written. Returns (cleaned zone read back, file rejects).
    """
    cur = current_raw_zone(landed)
    rejects = cur.where(F.col("batch_date").isNull()).select("object_key", "index_code").distinct()
    good = cur.where(F.col("batch_date").isNotNull())
    if start is not None and end is not None:
        good = good.where(in_window(F.col("batch_date"), start, end))
    zones.write_cleaned_zone(clean_quotes(good), cleaned_root, fmt=fmt)
    return zones.read_cleaned_zone(spark, cleaned_root, start, end, fmt=fmt), rejects


# ------------------------------------------------------------------- loading


def _check_missing_days(cleaned_window: DataFrame, start, end) -> DataFrame:
    """(index, day) pairs of the window without a file, for indices with at least one file in it."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    have = cleaned_window.select("index_code", "batch_date").distinct()
    indices = have.select("index_code").distinct()
    spine = indices.select("index_code", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("batch_date"))
    return spine.join(have, ["index_code", "batch_date"], "left_anti")


def load_cleaned_days(
    spark: SparkSession,
    landed: DataFrame,
    warehouse_path: str,
    work_root: str,
    start,
    end,
    on_missing: str = "skip",
    write_cleaned_zone: bool = False,
):
    """Clean the window's raw files and replace their (index, day) pairs in the warehouse.

    Order of work: check missing days (``on_missing='fail'`` raises before any
    write); clean the window's current raw files (and, with ``write_cleaned_zone``,
    write them to the cleaned zone and load from there); split accepted rows from rows whose record date is not their batch
    date; write the touched months anew; only then switch the table to them.
    Returns (table read back, rejects, counts).
    """
    cur = current_raw_zone(landed)
    window = cur.where(F.col("batch_date").isNotNull() & in_window(F.col("batch_date"), start, end))
    if on_missing == "fail":
        missing = _check_missing_days(window, start, end)
        if missing.limit(1).count() > 0:
            raise MissingDaysError(f"days without a raw file in {start}..{end}; nothing was written")
    if write_cleaned_zone:
        cleaned, _ = clean_raw_zone(spark, landed, f"{work_root}/cleaned", start=start, end=end)
    else:
        cleaned = clean_quotes(window)
    # Used for the accepted rows and the replaced keys: computed once.
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    accepted, rejects = split_incoming(cleaned)
    replaced = cleaned.select("index_code", "batch_date").distinct()
    counts = warehouse_files.replace_days(spark, warehouse_path, accepted, replaced)
    log.info("loaded window %s..%s: %s", start, end, counts)
    return warehouse_files.read_table(spark, warehouse_path), rejects, counts


def load_announced_files(
    spark: SparkSession, landed: DataFrame, notices: DataFrame, catalog: DataFrame, warehouse_path: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load exactly the raw files that arrival notices announce.

    Whole (index, day) pairs of the announced files are replaced with their accepted rows. Announced
    keys without a current, dated file change nothing, and repeated notices make no difference.
    Returns the table read back and what was left out: ``bad_notices``, ``unannounced_files`` (dated
    files without an accepted notice), ``absent_files`` (announced keys without a file) and
    ``rejected_lines`` (dated another day than their file).
    """
    records, bad_notices = unwrap_notifications(notices)
    announced = filter_arrivals(records, catalog).select("object_key").distinct()
    zone = current_raw_zone(landed)
    dated = zone.where(F.col("batch_date").isNotNull())
    cleaned = clean_quotes(dated.join(announced, "object_key", "left_semi"))
    accepted, rejected = split_incoming(cleaned)
    warehouse_files.replace_days(spark, warehouse_path, accepted, cleaned.select("index_code", "batch_date"))
    left_out = {
        "bad_notices": bad_notices,
        "unannounced_files": dated.select("object_key", "index_code", "batch_date").distinct().join(announced, "object_key", "left_anti"),
        "absent_files": announced.join(zone.select("object_key").distinct(), "object_key", "left_anti"),
        "rejected_lines": rejected,
    }
    return warehouse_files.read_table(spark, warehouse_path), left_out


def repair_warehouse(spark: SparkSession, landed: DataFrame, warehouse_path: str) -> tuple[DataFrame, DataFrame]:
    """Mend the whole warehouse from the landed files and switch to the result once it is written.

    Returns the table read back and the report of ``warehouse.repair_days``, which compares the
    landed quotes with the version before the repair. Repairing again changes nothing.
    """
    repaired, report = repair_days(warehouse_files.read_table(spark, warehouse_path), latest_landed_quotes(landed))
    warehouse_files.write_table(repaired, warehouse_path)
    return warehouse_files.read_table(spark, warehouse_path), report


def recover_lost_days(
    spark: SparkSession, landed: DataFrame, payloads: DataFrame, pages: DataFrame, warehouse_path: str, work_root: str
) -> tuple[DataFrame, DataFrame]:
    """Fill every day that the warehouse lacks from the first stage that still has it.

    Landed files come first (the latest quote), then service payloads, then fetched pages (all rows
    of the latest one that has the day; ties: greatest id). Days that the warehouse has stay as they
    are. Returns the table read back and the filled days with the ``stage`` that supplied them.
    """
    latest = latest_landed_quotes(landed).withColumnRenamed("recorded_date", "RECORDED_DATE")
    documents = document_rows(decode_documents(payloads), ["index_code", "requested_at", "payload_id"])
    rows = extract_rows(read_pages(pages), keep=["index_code", "fetched_at"])
    none = F.lit(0).cast("long")
    sources = [(3, "file", latest, F.col("landed_at"), none), (2, "payload", clean_quotes(documents), F.col("requested_at"), F.col("payload_id")),
               (1, "page", clean_quotes(rows), F.col("fetched_at"), F.col("page_id"))]
    offers = [df.select(*WAREHOUSE_COLUMNS, F.lit(rank).alias("rank"), F.lit(stage).alias("stage"), at.alias("at"), source.alias("source")) for rank, stage, df, at, source in sources]
    offered = offers[0].unionByName(offers[1]).unionByName(offers[2]).where(F.col("RECORDED_DATE").isNotNull())
    stored = warehouse_files.read_table(spark, warehouse_path).select("index_code", "RECORDED_DATE").distinct()
    lost = offered.join(stored, ["index_code", "RECORDED_DATE"], "left_anti")
    # Kept apart from the warehouse: the report and the load use it, and the days it holds are lost no more after that.
    path = f"{work_root}/recovered-{uuid.uuid4().hex[:12]}"
    _latest_source_per_group(lost, ["index_code", "RECORDED_DATE"], ["rank", "at", "source"]).write.parquet(path)
    found = spark.read.parquet(path)
    warehouse_files.replace_days(spark, warehouse_path, found, found.select("index_code", F.col("RECORDED_DATE").alias("batch_date")))
    filled = found.select("index_code", F.col("RECORDED_DATE").alias("recorded_date"), "stage").distinct()
    return warehouse_files.read_table(spark, warehouse_path), filled


def seed_warehouse(history: DataFrame, warehouse_path: str) -> None:
    """Create a warehouse table at ``warehouse_path`` holding ``history``'s rows."""
    warehouse_files.write_table(history.select(*WAREHOUSE_COLUMNS), warehouse_path)


# -------------------------------------------------------------- daily run


def resolve_business_date(pages: DataFrame, zone: str, run_time: dt.datetime | None = None) -> dt.date | None:
    """The business date of a daily run, resolved once for every stage.

    With ``run_time`` (an aware instant) it is that instant's date in ``zone``.
    Without it, the run is taken to happen at 17:00 in the zone on the latest
    date D for which some page was asked the one-day range 'D - D', so the
    business date is D.
    """
    if run_time is not None:
        import zoneinfo

        return run_time.astimezone(zoneinfo.ZoneInfo(zone)).date()
    from quoteflow.functions.dates import parse_range_text

    start, end = parse_range_text(F.col("range_text"))
    row = pages.select(start.alias("s"), end.alias("e")).where(F.col("s") == F.col("e")).agg(F.max("s")).first()
    return row[0] if row else None


def daily_refresh(
    spark: SparkSession,
    pages: DataFrame,
    warehouse_path: str,
    work_root: str,
    zone: str = "Asia/Bangkok",
    run_time: dt.datetime | None = None,
):
    """Extract the business day's pages, land, clean and load that day for every index.

    Pages asked for exactly the business date B ('B - B') are read once. Those without rows are
    rejects: they neither empty a day nor hide an earlier page. Per index the latest fetched of the
    others (ties: greatest page id) supplies the day. Its rows are saved as a snapshot and in the
    raw zone, cleaned into the cleaned zone, and the index's warehouse rows dated B are replaced by
    the rows dated B (a page with only the placeholder row empties the day). Returns (table read
    back, row rejects, page rejects, business date).
    """
    from quoteflow.functions.dates import site_range_text

    b = resolve_business_date(pages, zone, run_time)
    if b is None:
        return warehouse_files.read_table(spark, warehouse_path), None, None, None
    day = F.lit(b)
    parsed_path = f"{work_root}/pages-{uuid.uuid4().hex[:12]}"
    read_pages(pages.where(F.col("range_text") == site_range_text(day, day))).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    rows = latest_page_rows(extract_rows(parsed, keep=["index_code", "fetched_at", "range_text"]), ["index_code"])
    snapshot_rows(spark, rows, f"{work_root}/snapshots")
    stamp = F.date_format(day, "yyyyMMdd")
    landed = rows.select(
        F.concat(F.lit("stg_"), F.lower("index_code"), F.lit("_history/"), stamp, F.lit(".csv")).alias("object_key"),
        (F.col("row_idx") + 1).alias("line_no"),
        "index_code",
        *RAW_COLUMNS,
        day.alias("batch_date"),
    )
    partition_files.write_partitions(landed, f"{work_root}/raw", ["index_code", "batch_date"])
    zones.write_cleaned_zone(clean_quotes(landed), f"{work_root}/cleaned")
    cleaned_back = zones.read_cleaned_zone(spark, f"{work_root}/cleaned", b, b)
    accepted, row_rejects = split_incoming(cleaned_back)
    warehouse_files.replace_days(spark, warehouse_path, accepted, rows.select("index_code", day.alias("batch_date")))
    log.info("daily refresh for business date %s done", b)
    return warehouse_files.read_table(spark, warehouse_path), row_rejects, page_rejects(parsed), b
