"""The warehouse table as Parquet files, one folder per month of RECORDED_DATE, in versions.

``{path}/versions`` has one row per version of the table: the folder that holds each month. A load
writes the months it touches into new folders, and only then adds a version that names them next to
the untouched ones. Files of a version are never changed, so a load that fails at any point leaves
the table as it was, and readers see either the old or the new version. Earlier versions stay
readable; nothing deletes their files. Loads into one table must not overlap.

Months keep files large for a daily series (one row per index and day), and a load reads and writes
only those it touches. Rows without a date have a folder of their own.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from quoteflow.sources.zones import cluster_by

log = logging.getLogger(__name__)

_MONTH = "load_month"
#: The month of rows without a date.
_UNDATED = "none"
_VERSIONS = "version long, folders map<string,string>"


def _month(c):
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit(_UNDATED))


def _version(spark: SparkSession, path: str, number: int | None = None) -> tuple[int, dict[str, str]]:
    """Number and month folders of the newest version, or of the given one; (0, {}) if there is none."""
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{path}/versions")
        wanted = versions if number is None else versions.where(F.col("version") == number)
        row = wanted.orderBy(F.desc("version")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    return (row["version"], row["folders"]) if row else (0, {})


def _publish(spark: SparkSession, path: str, version: int, folders: dict[str, str]) -> None:
    """Add a version. Its single file appears in one step, which is what switches readers over."""
    row = spark.createDataFrame([(version, folders)], _VERSIONS)
    row.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _write_months(df: DataFrame, path: str) -> dict[str, str]:
    """Write rows into a new folder per month and return the folders by month."""
    root = f"data/{uuid.uuid4().hex}"
    rows = df.select(*WAREHOUSE_COLUMNS, _month(F.col("RECORDED_DATE")).alias(_MONTH))
    cluster_by(rows, [_MONTH]).write.partitionBy(_MONTH).parquet(f"{path}/{root}")
    schema = T.StructType([*WAREHOUSE_SCHEMA.fields, T.StructField(_MONTH, T.StringType())])
    # There are as many months as the window or the table has, so the driver may hold them.
    months = df.sparkSession.read.schema(schema).parquet(f"{path}/{root}").select(_MONTH).distinct().collect()
    return {m: f"{root}/{_MONTH}={m}" for (m,) in months}


def _read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], WAREHOUSE_SCHEMA)
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(*[f"{path}/{f}" for f in folders])


def write_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the whole content of the table at ``path``, creating the table if need be."""
    number, _ = _version(df.sparkSession, path)
    _publish(df.sparkSession, path, number + 1, _write_months(df, path))


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The newest version of the table, or an earlier one, with columns in table order."""
    number, folders = _version(spark, path, version)
    if not number:
        raise ValueError(f"no such table or version: {path}, {version or 'newest'}")
    return _read_folders(spark, path, sorted(folders.values()))


def replace_days(spark: SparkSession, path: str, accepted: DataFrame, replaced_days: DataFrame) -> dict[str, int]:
    """Replace (index_code, batch_date) pairs of the table with ``accepted`` rows.

    ``replaced_days`` lists the pairs; ``accepted`` holds warehouse rows whose RECORDED_DATE is one
    of those days. Returns how many days were replaced and how many rows were appended.
    """
    # The keys are bounded by the window's days times the indices. They are used several times.
    keys = replaced_days.select("index_code", F.col("batch_date").alias("RECORDED_DATE")).distinct().persist()
    try:
        touched = {r["month"]: r["n"] for r in keys.groupBy(_month(F.col("RECORDED_DATE")).alias("month")).agg(F.count(F.lit(1)).alias("n")).collect()}
        number, folders = _version(spark, path)
        stored = _read_folders(spark, path, [folders[m] for m in sorted(touched) if m in folders])
        kept = stored.join(keys, ["index_code", "RECORDED_DATE"], "left_anti").select(*WAREHOUSE_COLUMNS)
        written = _write_months(kept.unionByName(accepted.select(*WAREHOUSE_COLUMNS)), path) if touched else {}
        if touched:
            _publish(spark, path, number + 1, {m: f for m, f in folders.items() if m not in touched} | written)
        appended = _read_folders(spark, path, sorted(written.values())).join(keys, ["index_code", "RECORDED_DATE"], "left_semi")
        counts = {"days_replaced": sum(touched.values()), "rows_appended": appended.count()}
    finally:
        keys.unpersist()
    log.info("warehouse load into %s: %s", path, counts)
    return counts
