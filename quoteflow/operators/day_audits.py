"""Which days of an index each stage of the pipeline has, where they get lost, and what to load again.

A day is an (index_code, recorded_date) pair. The stages are fetched pages, service payloads, landed
files and the warehouse. Stages are compared by one union of tagged keys and one aggregation, which
combines repeated keys before they are shuffled, so a very frequent index costs no task more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.dates import business_date, file_batch_date, parse_range_text
from quoteflow.operators.load_requests import covered_catalog_indices


def _keys(rows: DataFrame, date: str, stage: str) -> DataFrame:
    return rows.where(F.col(date).isNotNull()).select("index_code", F.col(date).alias("recorded_date"), F.lit(stage).alias("stage"))


def trace_days(page_rows: DataFrame, payload_rows: DataFrame, file_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Every day with the stages that have it and the first later stage that lost it.

    All inputs have ``index_code`` and a typed ``RECORDED_DATE``; rows without a date count nowhere.
    """
    stages = {"page": page_rows, "payload": payload_rows, "file": file_rows, "warehouse": history}
    keys = None
    for stage, rows in stages.items():
        tagged = _keys(rows, "RECORDED_DATE", stage)
        keys = tagged if keys is None else keys.unionByName(tagged)
    names = dict(zip(stages, ["on_page", "in_payload", "in_file", "in_warehouse"], strict=True))
    days = keys.groupBy("index_code", "recorded_date").agg(*(F.max(F.col("stage") == s).alias(n) for s, n in names.items()))
    lost = F.when(F.col("on_page") & ~F.col("in_payload"), "payload")
    lost = lost.when((F.col("on_page") | F.col("in_payload")) & ~F.col("in_file"), "file").when(~F.col("in_warehouse"), "warehouse")
    return days.withColumn("lost_at", lost)


def warehouse_gap_fill(history: DataFrame, latest: DataFrame, current_files: DataFrame) -> DataFrame:
    """Trading days that an index lacks inside its stored range, and whether a raw file exists for them.

    A trading day is a date on which any index is stored or has landed. ``current_files`` has the
    ``index_code`` and ``batch_date`` of raw files.
    """
    stored = _keys(history, "RECORDED_DATE", "stored")
    ranges = stored.groupBy("index_code").agg(F.min("recorded_date").alias("s"), F.max("recorded_date").alias("e"))
    spine = ranges.select("index_code", F.explode(F.sequence("s", "e")).alias("recorded_date"), F.lit("range").alias("stage"))
    every = spine.unionByName(stored).unionByName(_keys(current_files, "batch_date", "file"))
    flags = every.groupBy("index_code", "recorded_date").agg(*(F.max(F.col("stage") == s).alias(s) for s in ("range", "stored", "file")))
    trading = stored.select("recorded_date").union(latest.select("recorded_date")).distinct()
    return flags.where(F.col("range") & ~F.col("stored")).join(trading, "recorded_date", "left_semi").select(
        "index_code", F.col("recorded_date").alias("missing_date"), F.col("file").alias("has_file"))


def page_fetch_gaps(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Weekdays of each catalogued index's listing period that no fetched page covers.

    The period ends at delisting, and never after the date (UTC) of the latest fetch; without any
    fetch there is none. A page covers the range it was asked for, whatever it holds, unless its
    HTML is NULL; reversed and unreadable ranges cover nothing. Ranges are merged in order of their
    start: days between the greatest end so far and the next start are gaps. Before that, ranges are
    reduced to one per index and start, so there are no more than calendar days.
    """
    start, end = parse_range_text(F.col("range_text"))
    fetched = pages.where(F.col("html").isNotNull()).select("index_code", start.alias("s"), end.alias("e")).where("s <= e")
    today = pages.agg(business_date(F.max("fetched_at"), F.lit("UTC")).alias("today"))
    # One row, joined to a catalog that has one row per index.
    period = catalog.join(F.broadcast(today), F.col("today").isNotNull()).select(
        "index_code", F.col("listed_on").alias("first"), F.least("delisted_on", "today").alias("last")).where("first <= last")
    # Empty ranges before and after the period turn its uncovered ends into gaps.
    bounds = period.select("index_code", F.explode(F.array(
        F.struct(F.col("first").alias("s"), F.date_sub("first", 1).alias("e")),
        F.struct(F.date_add("last", 1).alias("s"), F.col("last").alias("e")))).alias("r")).select("index_code", "r.*")
    ranges = fetched.unionByName(bounds).groupBy("index_code", "s").agg(F.max("e").alias("e"))
    before = Window.partitionBy("index_code").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    gaps = ranges.select("index_code", F.date_add(F.max("e").over(before), 1).alias("from"), F.date_sub("s", 1).alias("to"))
    inside = gaps.join(period, "index_code").select("index_code", F.greatest("from", "first").alias("from"), F.least("to", "last").alias("to"))
    days = inside.where("`from` <= `to`").select("index_code", F.explode(F.sequence("from", "to")).alias("missing_date"))
    return days.where(F.weekday("missing_date") < 5)


def load_rejects_by_reason(windows: DataFrame, catalog: DataFrame, rejects: DataFrame) -> DataFrame:
    """Refused lines per index, requested window and reason.

    ``windows`` are resolved load requests; those that ask for the same index and dates count once.
    ``rejects`` has index_code, object_key, landed_at and reason; a line belongs to its file's batch
    date, or to its landing date (UTC) if the file has none. Lines are first counted per day. Each
    window then takes two readings of a running total, at its end and before its start, so nothing
    is copied into overlapping windows.
    """
    asked = windows.where("window_start <= window_end").select("index_code", "window_start", "window_end").distinct()
    asked = covered_catalog_indices(asked, catalog).select("index_code", "window_start", "window_end").distinct()
    day = F.coalesce(file_batch_date(F.col("object_key")), business_date(F.col("landed_at"), F.lit("UTC")))
    daily = rejects.groupBy("index_code", "reason", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    ends = [F.struct(F.date_sub("window_start", 1).alias("day"), F.lit(-1).alias("sign")), F.struct(F.col("window_end").alias("day"), F.lit(1).alias("sign"))]
    reasons = daily.select("index_code", "reason").distinct()
    readings = asked.join(reasons, "index_code").select("*", F.explode(F.array(*ends)).alias("r")).select(
        "index_code", "reason", "window_start", "window_end", "r.*")
    events = readings.unionByName(daily, allowMissingColumns=True)
    # The default frame takes in all rows of the same day, so readings include that day's lines.
    total = F.sum("n").over(Window.partitionBy("index_code", "reason").orderBy("day"))
    read = events.withColumn("total", F.coalesce(total, F.lit(0))).where(F.col("sign").isNotNull())
    lines = F.sum(F.col("sign") * F.col("total")).alias("lines")
    return read.groupBy("index_code", "window_start", "window_end", "reason").agg(lines).where("lines > 0")
