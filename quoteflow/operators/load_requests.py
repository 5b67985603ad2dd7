"""Load requests: business dates, date windows, expected file paths and replayed loads.

A load request (``load_runs`` row) names an index (NULL: every catalogued index),
a window of dates (a NULL end means the business date of the request), the time
zone of its business day and what to do about days without a raw file.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.dates import business_date, file_batch_date, site_range_text
from quoteflow.operators.clean import clean_quotes
from quoteflow.operators.warehouse import replace_index_days
from quoteflow.schemas import SITE_DATE_FORMAT, SQL_DATE_FORMAT, STAMP_FORMAT

# The catalog is dealt into so many parts for requests that name no index.
CATALOG_PARTS = 32


_ZONE_NAMES: list[str] = []


def known_time_zones(spark: SparkSession) -> DataFrame:
    """IANA zone names (a fixed list of about 600), used to turn unknown names into NULL dates.

    The list is a literal array exploded on the executors, so no rows travel from Python.
    """
    if not _ZONE_NAMES:
        _ZONE_NAMES.extend(sorted(z for z in zoneinfo.available_timezones() if z not in ("Factory", "localtime")))
    zones = F.explode(F.array(*[F.lit(z) for z in _ZONE_NAMES])).alias("time_zone")
    return F.broadcast(spark.range(1).select(zones, F.lit(True).alias("zone_ok")))


def with_business_date(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Add ``business_date``: the calendar date of ``requested_at`` in the run's time zone."""
    joined = runs.join(known_time_zones(spark), "time_zone", "left")
    bd = business_date(F.col("requested_at"), F.col("time_zone"), F.coalesce("zone_ok", F.lit(False)))
    return joined.withColumn("business_date", bd).drop("zone_ok")


def resolve_windows(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end``, missing ends taken from the business date."""
    r = with_business_date(spark, runs)
    return r.withColumn("window_start", F.coalesce("start_date", "business_date")).withColumn(
        "window_end", F.coalesce("end_date", "business_date")
    )


def date_spine(resolved: DataFrame) -> DataFrame:
    """One row per calendar day of each resolved window, both ends and weekends included.

    A reversed window, or one with a NULL end, gives no rows.
    """
    s, e = F.col("window_start"), F.col("window_end")
    days = F.when(s.isNotNull() & e.isNotNull() & (s <= e), F.sequence(s, e))
    return resolved.select("*", F.explode(days).alias("batch_date"))


def format_dates(resolved: DataFrame) -> DataFrame:
    """The window start as file stamp, SQL date and site date, and the site's range text."""
    s, e = F.col("window_start"), F.col("window_end")
    return resolved.select(
        "run_id",
        F.date_format(s, STAMP_FORMAT).alias("file_stamp"),
        F.date_format(s, SQL_DATE_FORMAT).alias("sql_date"),
        F.date_format(s, SITE_DATE_FORMAT).alias("site_date"),
        site_range_text(s, e).alias("range_text"),
    )


def covered_catalog_indices(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """(run, catalog index) pairs: the run's own index if catalogued, or every catalog index.

    A request for every index meets the catalog part by part, so these requests and the catalog
    never come together under a single key. Part -1 holds each index for requests that name it.
    """
    cat = catalog.select(F.col("index_code").alias("cat_index"), "bucket", "raw_prefix")
    own = cat.select("*", F.lit(-1).alias("part"), F.col("cat_index").alias("named"))
    every = cat.select("*", F.pmod(F.xxhash64("cat_index"), F.lit(CATALOG_PARTS)).cast("int").alias("part"), F.lit("").alias("named"))
    parts = F.when(F.col("index_code").isNull(), F.sequence(F.lit(0), F.lit(CATALOG_PARTS - 1))).otherwise(F.array(F.lit(-1)))
    asked = resolved.select("*", F.explode(parts).alias("part"), F.coalesce("index_code", F.lit("")).alias("named"))
    return asked.join(own.unionByName(every), ["part", "named"]).drop("part", "named", "index_code").withColumnRenamed("cat_index", "index_code")


def zone_paths(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected raw and cleaned paths for every (run, index, day); unknown indices give no rows."""
    days = date_spine(covered_catalog_indices(resolved, catalog))
    stamp = F.date_format("batch_date", STAMP_FORMAT)
    return days.select(
        "run_id",
        "index_code",
        "batch_date",
        "on_missing",
        F.concat(F.col("raw_prefix"), stamp, F.lit(".csv")).alias("object_key"),
        F.concat(F.col("bucket"), F.lit("/"), F.col("raw_prefix"), stamp, F.lit(".csv")).alias("raw_path"),
        F.concat(F.col("bucket"), F.lit("/cleaned/"), F.col("raw_prefix"), stamp, F.lit(".csv")).alias("cleaned_path"),
    )


def missing_day_files(paths: DataFrame, landed: DataFrame) -> DataFrame:
    """Expected files that no landing (of any version) ever wrote."""
    keys = landed.select("object_key").distinct()
    return paths.join(keys, "object_key", "left_anti").select("run_id", "index_code", "batch_date", "on_missing")


def _run_days(resolved: DataFrame, catalog: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every request and day of its window, with the number of indices ``covered`` and of those ``seen``.

    ``firsts`` has the time of the first landing per (index_code, day); an index is seen if that is no
    later than the request. Requests for every index are not multiplied by the catalog: the landings of
    a day are counted up to each request, in order of time.
    """
    days = date_spine(resolved).select("run_id", "requested_at", "on_missing", "index_code", F.col("batch_date").alias("day"))
    in_time = F.coalesce(F.col("first_landed") <= F.col("requested_at"), F.lit(False))
    named = days.where(F.col("index_code").isNotNull()).join(firsts, ["index_code", "day"], "left")
    named = named.select(*days.columns, F.lit(1).cast("long").alias("covered"), in_time.cast("long").alias("seen"))
    codes = catalog.select("index_code").distinct()
    landings = firsts.join(codes, "index_code", "left_semi").select("day", F.col("first_landed").alias("at"), F.lit(1).alias("landing"))
    events = days.where(F.col("index_code").isNull()).withColumn("at", F.col("requested_at")).unionByName(landings, allowMissingColumns=True)
    # Equal times are counted together, so a file that lands at the time of the request is seen.
    until = Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    every = events.withColumn("seen", F.coalesce(F.sum("landing").over(until), F.lit(0))).where(F.col("landing").isNull())
    every = every.withColumn("covered", F.lit(codes.count()).cast("long"))
    return named.unionByName(every.select(*named.columns))


def replay_load_runs(
    spark: SparkSession, runs: DataFrame, landed: DataFrame, target: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply every load request in request order, each seeing only files landed by its request time.

    Loads replace whole (index, day) pairs, and a later request sees all files that an
    earlier one saw. So the last applied request that covers a pair sets its content, and
    the replay is one set-based job, not a loop over requests:

    1. count, per request and day, the covered indices and those with a visible file;
    2. refuse fail-mode requests that lack a visible file for any covered day;
    3. per (index, day) find the time of the last applied request, and load the accepted
       lines of the latest versions landed by then over the starting table.

    Returns (final table, per-run outcome).
    """
    resolved = resolve_windows(spark, runs)
    versions = landed.select("object_key", "landed_at", "index_code", file_batch_date(F.col("object_key")).alias("day")).where(F.col("day").isNotNull())
    firsts = versions.groupBy("index_code", "day").agg(F.min("landed_at").alias("first_landed"))
    run_days = _run_days(resolved, catalog, firsts)
    per_run = run_days.groupBy("run_id").agg(F.sum("covered").alias("window_days"), F.sum("seen").alias("days_seen"), F.first("on_missing").alias("mode"))
    lacking = F.col("window_days") - F.col("days_seen")
    per_run = per_run.select("run_id", "window_days", "days_seen", lacking.alias("days_missing"), ((F.col("mode") == "fail") & (lacking > 0)).alias("refused"))

    applied = date_spine(resolved).join(per_run.where("refused"), "run_id", "left_anti").withColumnRenamed("batch_date", "day")
    named = applied.where(F.col("index_code").isNotNull()).groupBy("index_code", "day").agg(F.max("requested_at").alias("named_at"))
    every = applied.where(F.col("index_code").isNull()).groupBy("day").agg(F.max("requested_at").alias("every_at"))
    codes = catalog.select("index_code", F.lit(True).alias("catalogued")).distinct()
    last = F.greatest("named_at", F.when(F.col("catalogued"), F.col("every_at")))
    pairs = firsts.join(named, ["index_code", "day"], "left").join(every, "day", "left").join(codes, "index_code", "left")
    pairs = pairs.select("index_code", "day", "first_landed", last.alias("requested_at")).where("first_landed <= requested_at")
    chosen = (
        versions.join(pairs, ["index_code", "day"])
        .where(F.col("landed_at") <= F.col("requested_at"))
        .groupBy("index_code", "day", "object_key")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    lines = landed.join(chosen, ["object_key", "landed_at", "index_code"], "left_semi")
    cleaned = clean_quotes(lines).withColumn("batch_date", file_batch_date(F.col("object_key")))
    accepted = cleaned.where(F.col("RECORDED_DATE") == F.col("batch_date"))
    replaced = pairs.select("index_code", F.col("day").alias("batch_date"))
    final = replace_index_days(target, accepted, replaced)

    outcome = runs.select("run_id", "requested_at", "on_missing").join(per_run, "run_id", "left").select(
        "run_id",
        "requested_at",
        F.when(F.col("refused"), "refused")
        .when(F.col("days_missing") > 0, "applied_with_skipped_days")
        .when(F.coalesce("window_days", F.lit(0)) == 0, "empty_window")
        .otherwise("applied")
        .alias("outcome"),
        F.when(F.col("refused"), 0).otherwise(F.coalesce("days_seen", F.lit(0))).cast("long").alias("days_loaded"),
        F.coalesce("days_missing", F.lit(0)).cast("long").alias("days_missing"),
    )
    return final, outcome
