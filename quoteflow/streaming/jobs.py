"""The streaming jobs: extract pages, filter arrivals, clean landings, track changed days,
de-duplicate notices, count hourly arrivals and reload days on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.dates import file_batch_date
from quoteflow.operators import html_tables, notices
from quoteflow.operators.clean import clean_quotes
from quoteflow.operators.raw_zone import latest_versions
from quoteflow.operators.warehouse import split_incoming
from quoteflow.schemas import DEFAULT_TABLE_ID, RAW_COLUMNS
from quoteflow.sources import warehouse_files
from quoteflow.streaming.common import write_batch


def _available_now(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)


def start_clean_landings(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Clean each landed line on its own and append it to a Parquet sink (exactly once)."""
    cleaned = clean_quotes(lines)
    return _available_now(cleaned.writeStream.format("parquet").outputMode("append"), checkpoint).start(sink)


def start_extract_pages(pages: DataFrame, sink: str, checkpoint: str, table_id: str = DEFAULT_TABLE_ID) -> StreamingQuery:
    """Extract quote rows of arriving pages to ``{sink}/rows`` and bad pages to ``{sink}/rejects``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = html_tables.read_pages(batch, table_id).persist()
        try:
            write_batch(html_tables.extract_rows(parsed), f"{sink}/rows", batch_id)
            write_batch(html_tables.page_rejects(parsed), f"{sink}/rejects", batch_id)
        finally:
            parsed.unpersist()

    return _available_now(pages.writeStream.foreachBatch(each), checkpoint).start()


def start_arrivals(notice_stream: DataFrame, catalog: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Accepted raw-file records of arriving notices to ``{sink}/records``, unreadable notices to ``{sink}/rejects``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = notices.parse_notices(batch).persist()
        try:
            records = notices.filter_arrivals(notices.notice_records(parsed), catalog)
            write_batch(records, f"{sink}/records", batch_id)
            rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
                "notice_id", "received_at", F.col("reject_reason").alias("reason")
            )
            write_batch(rejects, f"{sink}/rejects", batch_id)
        finally:
            parsed.unpersist()

    return _available_now(notice_stream.writeStream.foreachBatch(each), checkpoint).start()


def _changelog(sink: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return each


def start_changed_days(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Per (index, file batch date): distinct landings and the last landing time, kept as keyed state.

    Landings are de-duplicated on (object_key, landed_at) in state, so lines of
    one landing spread over micro-batches count once. Updated keys of every
    batch go to a changelog under ``sink``.
    """
    landings = (
        lines.select("index_code", "object_key", "landed_at")
        .withColumn("batch_date", file_batch_date(F.col("object_key")))
        .where(F.col("batch_date").isNotNull())
        .dropDuplicates(["object_key", "landed_at"])
    )
    days = landings.groupBy("index_code", "batch_date").agg(
        F.count(F.lit(1)).alias("versions"), F.max("landed_at").alias("last_landed")
    )
    return _available_now(days.writeStream.outputMode("update").foreachBatch(_changelog(sink)), checkpoint).start()


def start_dedup_notices(notice_stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Per message id, its first delivery so far, kept as keyed state (a later-processed earlier delivery still wins)."""
    records = notices.notice_records(notices.parse_notices(notice_stream))
    first = records.groupBy("message_id").agg(F.min(F.struct("received_at", "notice_id")).alias("f")).select(
        "message_id", F.col("f.notice_id").alias("first_notice_id"), F.col("f.received_at").alias("first_received")
    )
    return _available_now(first.writeStream.outputMode("update").foreachBatch(_changelog(sink)), checkpoint).start()


def start_hourly_arrivals(notice_stream: DataFrame, catalog: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Accepted records per (index, hourly event-time window, message), updated as late records arrive.

    No watermark drops late records: every record is counted. The distinct
    message count per window is taken from this per-message state when read.
    """
    records = notices.filter_arrivals(notices.notice_records(notices.parse_notices(notice_stream)), catalog)
    per_msg = records.groupBy("index_code", F.window("event_time", "1 hour").start.alias("window_start"), "message_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    return _available_now(per_msg.writeStream.outputMode("update").foreachBatch(_changelog(sink)), checkpoint).start()


def start_load_on_arrival(lines: DataFrame, warehouse_path: str, work: str, checkpoint: str) -> StreamingQuery:
    """Reload whole (index, day) pairs of the warehouse as raw lines land.

    The query's state holds, per (index, day), the lines of every version of the day's files, so the
    checkpoint is all that a restart needs. Each micro-batch gets the pairs it touched with all their
    lines, takes the current version of every file, whatever order versions arrived in, and replaces
    the pairs in the warehouse. Lines of another day than their file go to ``{work}/rejects``.
    Replaying a batch replaces the same pairs with the same rows. A pair's lines are one row of
    state: they are as many as the files of one index and day hold, times their versions.
    """
    line = ["object_key", "landed_at", "line_no", *RAW_COLUMNS]

    def each(batch: DataFrame, batch_id: int) -> None:
        # Used for the replaced days, their new rows and the rejects.
        batch = batch.persist()
        try:
            cleaned = clean_quotes(latest_versions(batch.select("index_code", "batch_date", F.inline("lines"))))
            accepted, rejects = split_incoming(cleaned)
            rejects.write.mode("overwrite").parquet(f"{work}/rejects/batch_id={batch_id}")
            warehouse_files.replace_days(batch.sparkSession, warehouse_path, accepted, batch)
        finally:
            batch.unpersist()

    dated = lines.withColumn("batch_date", file_batch_date(F.col("object_key"))).where(F.col("batch_date").isNotNull())
    days = dated.groupBy("index_code", "batch_date").agg(F.collect_list(F.struct(*line)).alias("lines"))
    return _available_now(days.writeStream.outputMode("update").foreachBatch(each), checkpoint).start()
