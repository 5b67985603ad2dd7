"""The cleaned zone as a partitioned dataset written from the executors.

Every write uses dynamic partition overwrite, so a rerun replaces exactly the
partitions (days) it writes and leaves all others alone. Readers declare their
schema and never infer it; CSV headers are checked by name and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.operators.warehouse import in_window
from quoteflow.schemas import CLEANED_ZONE_SCHEMA

# CSV options used on both write and read so text and doubles round-trip unchanged:
# non-finite doubles are spelled the same both ways, padding spaces are kept (the
# writer would trim them by default), and quoted text may hold line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def cluster_by(df: DataFrame, cols: list[str]) -> DataFrame:
    """Hash-cluster rows on ``cols`` into ``spark.sql.shuffle.partitions`` tasks.

    An explicit count keeps adaptive execution from coalescing a small write into
    one task that would then create every partition's file alone; each partition
    value still lands in exactly one task, so it gets one file.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def _writer(df: DataFrame, partition_cols: list[str], fmt: str):
    w = (
        cluster_by(df, partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
    )
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    return w


def write_partitioned(df: DataFrame, root: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``root`` partitioned by ``partition_cols``, replacing written partitions only.

    Rows are clustered by the partition columns first so that each partition is
    written by few tasks (few files) instead of by every task.
    """
    _writer(df, partition_cols, fmt).save(root)


def read_partitioned(
    spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a partitioned dataset with a declared schema (partition columns included)."""
    r = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        r = r.options(**CSV_OPTIONS).option("enforceSchema", False)
    return r.load(root)


def write_cleaned_zone(cleaned: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write cleaned quotes partitioned by batch_date (types kept in Parquet; headed CSV on request)."""
    cols = [f.name for f in CLEANED_ZONE_SCHEMA.fields]
    write_partitioned(cleaned.select(*cols), root, ["batch_date"], fmt=fmt)


def read_cleaned_zone(spark: SparkSession, root: str, start=None, end=None, fmt: str = "parquet") -> DataFrame:
    """Read the cleaned zone back, pruned to the partitions of a batch-date window."""
    data_fields = [f for f in CLEANED_ZONE_SCHEMA.fields if f.name != "batch_date"]
    schema = T.StructType(data_fields + [CLEANED_ZONE_SCHEMA["batch_date"]])
    df = read_partitioned(spark, root, schema, fmt=fmt)
    if start is not None and end is not None:
        df = df.where(in_window(F.col("batch_date"), start, end))
    return df.select(*[f.name for f in CLEANED_ZONE_SCHEMA.fields])
