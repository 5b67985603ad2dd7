"""Cleaning: raw quote text to one date and ten doubles, keeping every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.dates import parse_date
from quoteflow.functions.numbers import change_percent, change_value, parse_double
from quoteflow.schemas import PLAIN_NUMBER_COLUMNS, RAW_COLUMNS


def cleaned_columns(prefix: str = "") -> list:
    """The eleven typed columns computed from the ten raw text columns."""

    def col(name: str):
        return F.col(f"{prefix}{name}")

    return [
        parse_date(col("RECORDED_DATE")).alias("RECORDED_DATE"),
        parse_double(col("CLOSE_PRICE")).alias("INDEX_SCORE"),
        change_value(col("INDEX_CHANGE")).alias("INDEX_CHANGE_VALUE"),
        change_percent(col("INDEX_CHANGE")).alias("INDEX_CHANGE_PERCENT"),
    ] + [parse_double(col(c)).alias(c) for c in PLAIN_NUMBER_COLUMNS]


def clean_quotes(raw: DataFrame) -> DataFrame:
    """Project the ten raw text columns into typed quotes, passing other columns through.

    This is one narrow projection (no shuffle, no Python): bad values become NULL,
    and a placeholder line becomes a row of NULLs rather than being dropped.
    """
    keep = [c for c in raw.columns if c not in RAW_COLUMNS]
    return raw.select(*keep, *cleaned_columns())
