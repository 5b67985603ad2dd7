"""The raw zone: landed raw CSV lines, their current versions and audits over them.

A landed line carries ``object_key``, ``landed_at``, ``line_no``, ``index_code`` and
the ten raw text columns. An object may be written several times; the current raw
zone holds, per object key, only the lines of its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.dates import file_batch_date, utc_date_micros
from quoteflow.operators.clean import clean_quotes
from quoteflow.schemas import RAW_COLUMNS, VALUE_COLUMNS


def latest_versions(lines: DataFrame, key: str = "object_key", version: str = "landed_at") -> DataFrame:
    """Keep the lines of each key's latest version.

    The latest version per key is found by a partially aggregated ``max`` (map-side
    combine, so a key holding a third of the rows costs no single task more than
    its share), then matched back with a semi join on (key, version).
    """
    latest = lines.groupBy(key).agg(F.max(version).alias(version))
    return lines.join(latest, [key, version], "left_semi")


def current_raw_zone(landed: DataFrame, with_version: bool = False) -> DataFrame:
    """Current raw zone with the batch date read from each file's name.

    Columns: object_key, batch_date, line_no, index_code and the ten raw columns
    (and ``landed_at`` when ``with_version``). Repeated lines stay repeated; no
    value is parsed.
    """
    cur = latest_versions(landed)
    version = ["landed_at"] if with_version else []
    return cur.select(
        "object_key",
        file_batch_date(F.col("object_key")).alias("batch_date"),
        *version,
        "line_no",
        "index_code",
        *RAW_COLUMNS,
    )


def clean_current_zone(landed: DataFrame) -> DataFrame:
    """Every line of the current raw zone, cleaned; files without a dated name included."""
    return clean_quotes(current_raw_zone(landed))


def first_row_value(zone: DataFrame) -> DataFrame:
    """Per file, the RECORDED_DATE text of its first line (least line_no), NULL kept."""
    first = F.min_by(F.struct("line_no", "RECORDED_DATE"), "line_no")
    return zone.groupBy("object_key").agg(first.alias("f")).select(
        "object_key", F.col("f.line_no").alias("first_line_no"), F.col("f.RECORDED_DATE").alias("first_date_text")
    )


def landing_rejects(cleaned_zone: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Current-zone lines a load refuses, with the first reason that applies and the ``keep`` columns."""
    reason = (
        F.when(F.col("batch_date").isNull(), "bad_batch_date")
        .when(F.col("RECORDED_DATE").isNull(), "no_record_date")
        .when(F.col("RECORDED_DATE") != F.col("batch_date"), "date_mismatch")
    )
    return (
        cleaned_zone.select(
            "object_key",
            "line_no",
            "index_code",
            "batch_date",
            F.col("RECORDED_DATE").alias("recorded_date"),
            reason.alias("reason"),
            *(keep or []),
        )
        .where(F.col("reason").isNotNull())
    )


def misnamed_landings(cleaned_zone: DataFrame) -> DataFrame:
    """Current files whose name does not match their content."""
    per_file = cleaned_zone.groupBy("object_key").agg(
        F.min("index_code").alias("index_code"),
        F.first("batch_date").alias("batch_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("RECORDED_DATE") == F.col("batch_date"), True)).alias("on_day"),
        F.count(F.when(F.col("RECORDED_DATE").isNull(), True)).alias("undated"),
    )
    return per_file.where(F.col("batch_date").isNull() | (F.col("on_day") < F.col("lines")))


def landing_delay(landed: DataFrame) -> DataFrame:
    """Per index: landings (distinct object and landing time), those over 48 h late, and the largest delay."""
    landings = (
        landed.select("index_code", "object_key", "landed_at")
        .distinct()
        .withColumn("batch_date", file_batch_date(F.col("object_key")))
        .where(F.col("batch_date").isNotNull())
    )
    delay = (F.unix_micros("landed_at") - utc_date_micros(F.col("batch_date"))) / F.lit(3_600_000_000.0)
    return (
        landings.withColumn("delay", delay)
        .groupBy("index_code")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count(F.when(F.col("delay") > 48, True)).alias("late"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def latest_landed_quotes(landed: DataFrame) -> DataFrame:
    """Per (index, trading date) the most recently landed cleaned quote, so corrections win.

    Ties on landing time go to the greatest object key, then the least line number.
    ``max_by`` aggregates partially, so a hot index does not load one task.
    """
    cleaned = clean_quotes(landed).where(F.col("RECORDED_DATE").isNotNull())
    pick = F.max_by(
        F.struct(*VALUE_COLUMNS, "landed_at", "object_key"),
        F.struct("landed_at", "object_key", (-F.col("line_no")).alias("neg_line")),
    )
    return (
        cleaned.groupBy("index_code", F.col("RECORDED_DATE").alias("recorded_date"))
        .agg(pick.alias("q"))
        .select("index_code", "recorded_date", *[F.col(f"q.{c}").alias(c) for c in VALUE_COLUMNS + ["landed_at", "object_key"]])
    )


def quote_revisions(landed: DataFrame) -> DataFrame:
    """Index days whose closing level was landed with more than one distinct value."""
    cleaned = clean_quotes(landed).where(F.col("RECORDED_DATE").isNotNull())
    score = F.when(~F.isnan("INDEX_SCORE"), F.col("INDEX_SCORE"))
    return (
        cleaned.groupBy("index_code", F.col("RECORDED_DATE").alias("recorded_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(score).alias("distinct_scores"),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("distinct_scores") > 1)
    )
