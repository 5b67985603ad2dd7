"""Stream sources, per-batch sinks and reading their results back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, table: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``.

    These are ``{table}.parquet``, a file or a folder of parts, and numbered files such as
    ``{table}-001.parquet``. New ones become new micro-batches.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern reads single files as well as the parts of a folder.
    return r.parquet(f"{folder}/{{{table}.parquet,{table}-[0-9]*.parquet}}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``{root}/batch_id={id}``; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written by ``write_batch`` (with their ``batch_id``); empty if nothing was written."""
    from pyspark.sql import types as T

    full = StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The last written row of each key in an update-mode changelog (greatest batch_id wins)."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*values), "batch_id")
    return changelog.groupBy(*keys).agg(best.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
