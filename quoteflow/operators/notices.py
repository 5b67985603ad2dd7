"""File-arrival notices: an envelope whose ``Records[].Sns.Message`` is a JSON string
holding ``Records[]`` of object events. Decoding is built-in JSON, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.json import JSON_OPTIONS, is_json

_ENVELOPE = "struct<Records: array<struct<Sns: struct<MessageId: string, Message: string>>>>"
_MESSAGE = (
    "struct<Records: array<struct<eventName: string, eventTime: string, "
    "s3: struct<bucket: struct<name: string>, object: struct<key: string>>>>>"
)


def _url_decode(c):
    """'+' becomes a space and %XX sequences are UTF-8 bytes; a bad escape keeps the text."""
    return F.coalesce(F.try_url_decode(c), c)


def parse_notices(notices: DataFrame) -> DataFrame:
    """Add ``envelope`` (array of (sns_idx, message id, parsed message)) and ``reject_reason``.

    Reasons: bad_body (not JSON, or no Records array), bad_message (a message
    missing, not JSON, or without Records) and empty (no record in any message).
    """
    env = F.from_json("body", _ENVELOPE, JSON_OPTIONS)
    msgs = F.transform(
        env["Records"],
        lambda r, i: F.struct(
            i.alias("sns_idx"),
            r["Sns"]["MessageId"].alias("message_id"),
            is_json(r["Sns"]["Message"]).alias("ok"),
            F.from_json(r["Sns"]["Message"], _MESSAGE, JSON_OPTIONS)["Records"].alias("records"),
        ),
    )
    parsed = notices.withColumn("msgs", F.when(is_json(F.col("body")), msgs))
    bad_msg = F.exists("msgs", lambda m: ~m["ok"] | m["records"].isNull())
    n_records = F.aggregate("msgs", F.lit(0), lambda acc, m: acc + F.coalesce(F.size(m["records"]), F.lit(0)))
    reason = (
        F.when(F.col("msgs").isNull(), "bad_body")
        .when(bad_msg, "bad_message")
        .when(n_records == 0, "empty")
    )
    return parsed.withColumn("reject_reason", reason)


def notice_records(parsed: DataFrame) -> DataFrame:
    """One row per object event of every readable notice, every record, not only the first."""
    good = parsed.where(F.col("reject_reason").isNull())
    per_msg = good.select("notice_id", "received_at", F.explode("msgs").alias("m"))
    per_rec = per_msg.select(
        "notice_id",
        "received_at",
        F.col("m.sns_idx").alias("sns_idx"),
        F.col("m.message_id").alias("message_id"),
        F.posexplode("m.records").alias("record_idx", "r"),
    )
    return per_rec.select(
        "notice_id",
        "sns_idx",
        "record_idx",
        "message_id",
        F.col("r.eventName").alias("event_name"),
        F.col("r.s3.bucket.name").alias("bucket"),
        _url_decode(F.col("r.s3.object.key")).alias("object_key"),
        F.col("r.eventTime").try_cast("timestamp").alias("event_time"),
        "received_at",
    )


def unwrap_notifications(notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Object events of all notices, and the rejects (notice_id, received_at, reason)."""
    parsed = parse_notices(notices)
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
        "notice_id", "received_at", F.col("reject_reason").alias("reason")
    )
    return notice_records(parsed), rejects


def _folder_prefixes(key):
    """Every '/'-terminated prefix of an object key: 'a/b/x.csv' gives ['a/', 'a/b/']."""
    parts = F.split(key, "/")
    depth = F.size(parts) - 1
    steps = F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>"))
    return F.transform(steps, lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))


def filter_arrivals(
    records: DataFrame,
    catalog: DataFrame,
    event_name: str = "ObjectCreated:Put",
    match: str = "prefix",
) -> DataFrame:
    """Records announcing a new raw file of a catalogued index in its bucket and folder.

    The key must start with the index's raw prefix (case matters), so the
    pipeline's own ``cleaned/`` output never triggers a load. ``match="contains"``
    accepts any key containing the folder, as the original trigger did.

    The join is on (bucket, folder prefix): each key is expanded into its few
    '/'-terminated prefixes, so no bucket meets in a single task. Raw prefixes not
    ending in '/' are matched by bucket alone.
    """
    cat = catalog.select(F.col("bucket").alias("cat_bucket"), "raw_prefix", F.col("index_code"))
    cand = records.where(F.col("event_name") == event_name)
    out_cols = ["notice_id", "sns_idx", "record_idx", "message_id", "index_code", "bucket", "object_key", "event_time", "received_at"]
    in_folder = cand["object_key"].contains(cat["raw_prefix"]) if match == "contains" else cand["object_key"].startswith(cat["raw_prefix"])
    if match == "contains":
        return cand.join(cat, (cand["bucket"] == cat["cat_bucket"]) & in_folder).select(*out_cols)
    folders = cat.where(F.col("raw_prefix").endswith("/"))
    others = cat.where(~F.col("raw_prefix").endswith("/"))
    expanded = cand.select("*", F.explode(_folder_prefixes(F.col("object_key"))).alias("folder"))
    by_folder = expanded.join(
        folders, (expanded["bucket"] == folders["cat_bucket"]) & (expanded["folder"] == folders["raw_prefix"])
    ).select(*out_cols)
    by_bucket = cand.join(others, (cand["bucket"] == others["cat_bucket"]) & cand["object_key"].startswith(others["raw_prefix"])).select(*out_cols)
    return by_folder.unionByName(by_bucket)


def arrival_dedup(records: DataFrame) -> DataFrame:
    """One row per message id: its first delivery (least received_at, then notice_id) and the delivery count."""
    per_notice = records.select("message_id", "notice_id", "received_at").distinct()
    return per_notice.groupBy("message_id").agg(
        F.min(F.struct("received_at", "notice_id")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        "message_id",
        F.col("first.notice_id").alias("first_notice_id"),
        F.col("first.received_at").alias("first_received"),
        "deliveries",
    )


def arrival_trigger(accepted: DataFrame) -> DataFrame:
    """Index days to reload: per (index, file batch date), first receipt, last event time and distinct messages."""
    from quoteflow.functions.dates import file_batch_date

    dated = accepted.withColumn("batch_date", file_batch_date(F.col("object_key"))).where(F.col("batch_date").isNotNull())
    return dated.groupBy("index_code", "batch_date").agg(
        F.min("received_at").alias("first_received"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("message_id").alias("notices"),
    )
