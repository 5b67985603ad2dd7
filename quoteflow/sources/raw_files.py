"""Raw quote files read by their paths: one headed CSV file per index and day.

The files of requested days are listed and compared with what is asked for before any is read. Each
file's header must name the raw columns in order; text keeps its spaces, quotes and line breaks.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schemas import RAW_COLUMNS, STAMP_FORMAT
from quoteflow.sources.partition_files import by_key, list_files, read_csv_files

log = logging.getLogger(__name__)


class MissingFilesError(RuntimeError):
    """Requested days have no raw file; nothing was read."""


def requested_files(catalog: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The file expected for every catalogued index and calendar day: index_code, batch_date, object_key."""
    days = F.when(F.lit(start <= end), F.sequence(F.lit(start), F.lit(end)))
    wanted = catalog.select("index_code", "raw_prefix", F.explode(days).alias("batch_date"))
    key = F.concat("raw_prefix", F.date_format("batch_date", STAMP_FORMAT), F.lit(".csv"))
    return wanted.select("index_code", "batch_date", key.alias("object_key"))


def scan_days(spark: SparkSession, root: str, catalog: DataFrame, start: dt.date, end: dt.date, on_missing: str = "skip") -> tuple[DataFrame, DataFrame]:
    """Lines of the raw files of every catalogued index from ``start`` to ``end``, both included.

    Returns (lines, missing days). With ``on_missing="fail"`` one missing day raises
    ``MissingFilesError`` before any file is read. A header that renames, reorders, lacks or adds a
    column fails the job when its file is read; a file without even a header counts as missing.
    Empty text comes back as NULL. Tasks list the folders and read the files; the driver holds no list.
    """
    wanted = requested_files(catalog, start, end)
    found = list_files(catalog.select(F.regexp_extract("raw_prefix", "^(?s:.*/)?", 0).alias("folder")), root)
    missing = wanted.join(found, "object_key", "left_anti").select("index_code", "batch_date")
    absent = missing.count()
    log.info("%s requested days from %s to %s have no raw file", absent, start, end)
    if absent and on_missing == "fail":
        first = ", ".join(f"{r['index_code']} {r['batch_date']}" for r in missing.orderBy("batch_date", "index_code").take(5))
        raise MissingFilesError(f"{absent} requested days have no raw file, the first being {first}")
    present = wanted.join(found, "object_key", "left_semi").withColumnRenamed("object_key", "path")
    lines = read_csv_files(by_key(present, ["path"]), root, RAW_COLUMNS)
    return lines.select("index_code", "batch_date", *(F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS)), missing
