"""Warehouse queries: whole-day replacement as a query, previews and quality audits.

Warehouse rows have ``index_code``, ``RECORDED_DATE`` and ten double value
columns. The table has no key: repeated rows are kept and counted everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.schemas import VALUE_COLUMNS, WAREHOUSE_COLUMNS


def empty_batch(spark) -> DataFrame:
    """A warehouse batch with no rows: the neutral element of ``union_batches``."""
    from quoteflow.schemas import WAREHOUSE_SCHEMA

    return spark.createDataFrame([], WAREHOUSE_SCHEMA)


def union_batches(batches: list[DataFrame], spark=None) -> DataFrame:
    """Concatenate daily batches by column name, keeping repeated rows (no batches: an empty batch)."""
    if not batches:
        return empty_batch(spark)
    out = batches[0].select(*WAREHOUSE_COLUMNS)
    for b in batches[1:]:
        out = out.unionByName(b.select(*WAREHOUSE_COLUMNS))
    return out


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def in_window(c: Column, start, end) -> Column:
    """Both ends included."""
    return c.between(_as_date(start), _as_date(end))


def delete_dates(target: DataFrame, start, end) -> DataFrame:
    """Rows dated outside the calendar window, NULL-dated rows included.

    A range predicate rather than an anti join against a list of days: it is
    pushed into the scan and never drops NULL dates the way ``NOT IN`` would.
    """
    d = F.col("RECORDED_DATE")
    return target.where(d.isNull() | ~in_window(d, start, end))


def replace_dates(target: DataFrame, incoming: DataFrame, start, end) -> DataFrame:
    """Delete the window's days, then append every incoming row unchecked (a multiset union)."""
    return delete_dates(target, start, end).select(*WAREHOUSE_COLUMNS).unionByName(incoming.select(*WAREHOUSE_COLUMNS))


def replace_index_days(target: DataFrame, accepted: DataFrame, replaced_days: DataFrame) -> DataFrame:
    """Replace whole (index_code, day) pairs: drop their target rows, add the accepted rows.

    ``replaced_days`` has ``index_code`` and ``batch_date``; NULL-dated target rows
    never match and stay. The anti join is on both keys, so one hot index spreads
    over its days.
    """
    keys = replaced_days.select("index_code", F.col("batch_date").alias("RECORDED_DATE")).distinct()
    kept = target.join(keys, ["index_code", "RECORDED_DATE"], "left_anti")
    return kept.select(*WAREHOUSE_COLUMNS).unionByName(accepted.select(*WAREHOUSE_COLUMNS))


def split_incoming(cleaned_zone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (record date equals the file's batch date) and the rejects."""
    ok = F.col("RECORDED_DATE").isNotNull() & (F.col("RECORDED_DATE") == F.col("batch_date"))
    return cleaned_zone.where(ok), cleaned_zone.where(~ok | F.col("RECORDED_DATE").isNull())


def load_row_count(incoming: DataFrame) -> DataFrame:
    """One row: accepted rows appended, rows rejected, and (index, batch day) pairs replaced."""
    ok = F.col("RECORDED_DATE").isNotNull() & (F.col("RECORDED_DATE") == F.col("batch_date"))
    return incoming.agg(
        F.count(F.when(ok, True)).alias("rows_appended"),
        F.count(F.when(~F.coalesce(ok, F.lit(False)), True)).alias("rows_rejected"),
        F.count_distinct("index_code", "batch_date").alias("days_replaced"),
    )


def preview_order() -> list[Column]:
    """index_code, RECORDED_DATE, then each value column; NULL first, NaN after every number."""
    return [F.col(c).asc_nulls_first() for c in WAREHOUSE_COLUMNS]


def preview(target: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n (a top-k, no full sort)."""
    top = target.select(*WAREHOUSE_COLUMNS).orderBy(*preview_order()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*preview_order())).alias("rank"), *WAREHOUSE_COLUMNS)


def warehouse_duplicates(target: DataFrame) -> DataFrame:
    """Index days held more than once: total rows and distinct rows (NULL = NULL, NaN = NaN)."""
    dated = target.where(F.col("RECORDED_DATE").isNotNull()).select(*WAREHOUSE_COLUMNS)
    per_row = dated.groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("index_code", "RECORDED_DATE")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def ohlc_violations(target: DataFrame) -> DataFrame:
    """Rows whose low is above, or high below, the open and close levels."""
    o, c, h, lo = (F.col(x) for x in ("OPEN_PRICE", "INDEX_SCORE", "HIGHEST_PRICE", "LOWEST_PRICE"))
    complete = _finite("OPEN_PRICE") & _finite("INDEX_SCORE") & _finite("HIGHEST_PRICE") & _finite("LOWEST_PRICE")
    bad = (lo > F.least(o, c)) | (h < F.greatest(o, c))
    return target.where(complete & bad).select(
        "index_code", "RECORDED_DATE", "OPEN_PRICE", "INDEX_SCORE", "HIGHEST_PRICE", "LOWEST_PRICE"
    )


def _single_days(target: DataFrame) -> DataFrame:
    """Index days with exactly one distinct finite closing score, aggregated first."""
    score = F.when(~F.isnan("INDEX_SCORE"), F.col("INDEX_SCORE"))
    return (
        target.where(F.col("RECORDED_DATE").isNotNull())
        .groupBy("index_code", "RECORDED_DATE")
        .agg(
            F.count_distinct(score).alias("n_scores"),
            F.max(score).alias("score"),
            F.count_distinct("INDEX_CHANGE_VALUE").alias("n_changes"),
            F.max("INDEX_CHANGE_VALUE").alias("change"),
        )
        .where(F.col("n_scores") == 1)
    )


def change_consistency(target: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare each day's reported change with its close minus the previous stored close.

    The window runs over one row per index day (aggregated first), not over raw rows.
    """
    days = _single_days(target)
    w = Window.partitionBy("index_code").orderBy("RECORDED_DATE")
    with_prev = days.select(
        "index_code",
        "RECORDED_DATE",
        "score",
        "n_changes",
        "change",
        F.lag("RECORDED_DATE").over(w).alias("prev_date"),
        F.lag("score").over(w).alias("prev_score"),
    )
    implied = F.col("score") - F.col("prev_score")
    return with_prev.where((F.col("n_changes") == 1) & F.col("prev_date").isNotNull()).select(
        "index_code",
        F.col("RECORDED_DATE").alias("recorded_date"),
        "prev_date",
        implied.alias("implied_change"),
        F.col("change").alias("reported_change"),
        F.coalesce(F.abs(implied - F.col("change")) <= F.lit(tolerance), F.lit(False)).alias("consistent"),
    )


def warehouse_gaps(target: DataFrame, max_days: int = 4) -> DataFrame:
    """Stretches of more than ``max_days`` calendar days between consecutive stored days of an index."""
    days = target.where(F.col("RECORDED_DATE").isNotNull()).select("index_code", "RECORDED_DATE").distinct()
    w = Window.partitionBy("index_code").orderBy("RECORDED_DATE")
    nxt = days.select(
        "index_code",
        F.col("RECORDED_DATE").alias("gap_after"),
        F.lead("RECORDED_DATE").over(w).alias("gap_before"),
    )
    return nxt.withColumn("gap_days", F.datediff("gap_before", "gap_after")).where(F.col("gap_days") > max_days)


def values_match(a: Column, b: Column, rel: float = 1e-9) -> Column:
    """Both NULL, both NaN, equal, or finite and within a relative tolerance."""
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    close = finite & (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return F.coalesce((a.isNull() & b.isNull()) | (F.isnan(a) & F.isnan(b)) | (a == b) | close, F.lit(False))


def reconcile(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Classify each index day as equal, different, only_history or only_landed.

    One full outer join of warehouse rows with the latest landed quote per day,
    then one aggregation per day: the landed side is computed once.
    """
    hist = target.where(F.col("RECORDED_DATE").isNotNull()).select(
        "index_code",
        F.col("RECORDED_DATE").alias("recorded_date"),
        F.lit(True).alias("in_history"),
        *[F.col(c).alias(f"h_{c}") for c in VALUE_COLUMNS],
    )
    land = latest.select("index_code", "recorded_date", F.lit(True).alias("landed"), *VALUE_COLUMNS)
    joined = hist.join(land, ["index_code", "recorded_date"], "full")
    match = F.lit(True)
    for c in VALUE_COLUMNS:
        match = match & values_match(F.col(f"h_{c}"), F.col(c))
    per_day = joined.groupBy("index_code", "recorded_date").agg(
        F.count("in_history").alias("history_rows"),
        F.max(F.coalesce("landed", F.lit(False))).alias("has_landed"),
        F.min(F.when(F.col("in_history") & F.col("landed"), match)).alias("all_match"),
    )
    status = (
        F.when(F.col("history_rows") == 0, "only_landed")
        .when(~F.col("has_landed"), "only_history")
        .when(F.col("all_match"), "equal")
        .otherwise("different")
    )
    return per_day.select("index_code", "recorded_date", "history_rows", status.alias("status"))


def monthly_ohlc(latest: DataFrame) -> DataFrame:
    """Monthly open, high, low, close and volume bars per index from daily quotes."""
    return (
        latest.groupBy("index_code", F.trunc("recorded_date", "month").alias("month"))
        .agg(
            F.min("recorded_date").alias("first_date"),
            F.max("recorded_date").alias("last_date"),
            F.min_by("OPEN_PRICE", "recorded_date").alias("open"),
            F.max("HIGHEST_PRICE").alias("high"),
            F.min("LOWEST_PRICE").alias("low"),
            F.max_by("INDEX_SCORE", "recorded_date").alias("close"),
            F.sum("MACHED_VOLUME").alias("volume"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def approx_volume_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of daily matched volume per index (rank error 1/accuracy)."""
    vol = latest.where(F.col("MACHED_VOLUME").isNotNull() & ~F.isnan("MACHED_VOLUME"))
    q = F.percentile_approx("MACHED_VOLUME", [0.5, 0.95], accuracy)
    return vol.groupBy("index_code").agg(q.alias("q")).select(
        "index_code", F.col("q")[0].alias("median_volume"), F.col("q")[1].alias("p95_volume")
    )


def index_coverage(catalog: DataFrame, target: DataFrame, landed: DataFrame, pages: DataFrame) -> DataFrame:
    """Per catalogued index: warehouse days and range, raw files and fetched pages (0 when none)."""
    hist = target.groupBy("index_code").agg(
        F.count_distinct("RECORDED_DATE").alias("history_days"),
        F.min("RECORDED_DATE").alias("first_day"),
        F.max("RECORDED_DATE").alias("last_day"),
    )
    files = landed.select("index_code", "object_key").distinct().groupBy("index_code").agg(F.count(F.lit(1)).alias("raw_files"))
    fetched = pages.groupBy("index_code").agg(F.count(F.lit(1)).alias("pages"))
    out = catalog.select("index_code").join(hist, "index_code", "left").join(files, "index_code", "left").join(fetched, "index_code", "left")
    return out.select(
        "index_code",
        F.coalesce("history_days", F.lit(0)).cast("long").alias("history_days"),
        "first_day",
        "last_day",
        F.coalesce("raw_files", F.lit(0)).cast("long").alias("raw_files"),
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
    )


def out_of_listing_rows(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest quotes dated before an index's listing or after its delisting."""
    cat = catalog.select("index_code", "listed_on", "delisted_on")
    j = latest.select("index_code", "recorded_date").join(cat, "index_code")
    side = F.when(F.col("recorded_date") < F.col("listed_on"), "before_listing").when(
        F.col("delisted_on").isNotNull() & (F.col("recorded_date") > F.col("delisted_on")), "after_delisting"
    )
    return j.select("index_code", "recorded_date", "listed_on", "delisted_on", side.alias("side")).where(F.col("side").isNotNull())


def repair_days(target: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Warehouse rows mended from the latest landed quotes, and a report of the days that change.

    A day that ever landed gets that quote as its only row. Other days keep every distinct row once,
    so conflicting ones stay. Rows without a date stay once each unless all their values are NULL.
    NULL equals NULL and NaN equals NaN. The report has index_code, recorded_date, the day's old
    ``history_rows`` and an ``action``: ``added``, ``corrected``, ``collapsed`` (repeated rows
    became one) or ``conflict`` (different rows that no landed quote settles).
    """
    landed = latest.select("index_code", F.col("recorded_date").alias("RECORDED_DATE"), *VALUE_COLUMNS)
    distinct = target.groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    empty = F.col("RECORDED_DATE").isNull() & F.forall(F.array(*VALUE_COLUMNS), lambda v: v.isNull())
    kept = distinct.where(~empty).join(landed.select("index_code", "RECORDED_DATE"), ["index_code", "RECORDED_DATE"], "left_anti")
    repaired = kept.select(*WAREHOUSE_COLUMNS).unionByName(landed)

    # One aggregation of both sides' rows per day; a third of all rows in one index spread over its days.
    values = F.struct(*VALUE_COLUMNS)
    old = distinct.where(F.col("RECORDED_DATE").isNotNull()).select("index_code", "RECORDED_DATE", "copies", values.alias("old"))
    new = landed.select("index_code", "RECORDED_DATE", values.alias("new"))
    days = old.unionByName(new, allowMissingColumns=True).groupBy("index_code", F.col("RECORDED_DATE").alias("recorded_date")).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("history_rows"), F.count("old").alias("kinds"),
        F.max("old").alias("old"), F.max("new").alias("new"))
    action = (
        F.when(F.col("history_rows") == 0, "added")
        .when(F.col("new").isNull() & (F.col("kinds") > 1), "conflict")
        .when(F.col("new").isNotNull() & ((F.col("kinds") > 1) | ~F.col("old").eqNullSafe(F.col("new"))), "corrected")
        .when(F.col("history_rows") > 1, "collapsed"))
    report = days.select("index_code", "recorded_date", "history_rows", action.alias("action")).where(F.col("action").isNotNull())
    return repaired, report
