"""Quote tables from fetched pages: find, read, upper-case, drop columns, name, extract.

The page reader is the one Python stage (``mapInArrow`` with Arrow batches);
every later step is a built-in array expression. Column pruning and filters do
not pass through ``mapInArrow``, so pages are narrowed to the needed columns
before it.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.dates import parse_date, parse_range_text
from quoteflow.functions.text import normalize_cell, upper_text
from quoteflow.operators import html_parser
from quoteflow.schemas import (
    ADJUSTED_PRICE_HEADER,
    BLANK_HEADER_POSITIONS,
    DEFAULT_TABLE_ID,
    PLACEHOLDER_TEXT,
    RAW_COLUMNS,
)

# Ship the reader with the task closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(html_parser)

_COMPUTED = T.StructType(
    [
        T.StructField("has_html", T.BooleanType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("table_html", T.StringType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

PAGE_COLUMNS = ["page_id", "index_code", "fetched_at", "range_text"]


def read_pages(pages: DataFrame, table_id: str = DEFAULT_TABLE_ID, keep: list[str] | None = None, markup: bool = False, rows: bool = True) -> DataFrame:
    """Read every page once: a status row per page and a row per body row of its quote table.

    The table's own HTML comes with the status row only if ``markup`` is set. Without ``rows`` there
    are status rows only, for uses that need no more.
    """
    keep = [c for c in (keep or PAGE_COLUMNS) if c in pages.columns]
    narrow = pages.select(*keep, "html")
    schema = T.StructType([narrow.schema[c] for c in keep] + _COMPUTED.fields)
    tid = table_id

    def run(batches):
        return html_parser.read_page_batches(batches, tid, keep, markup, rows)

    return narrow.mapInArrow(run, schema)


def page_status(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("row_idx").isNull())


def body_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("row_idx").isNotNull())


def html_find_table(parsed: DataFrame) -> DataFrame:
    """(page_id, found, table_html) for every page, read with ``markup``."""
    return page_status(parsed).select("page_id", F.coalesce("found", F.lit(False)).alias("found"), "table_html")


def html_table_rows(parsed: DataFrame) -> DataFrame:
    """(page_id, row_idx, header, cells) for every body row of every found table."""
    return body_rows(parsed).select("page_id", "row_idx", "header", "cells")


def upper_table(rows: DataFrame) -> DataFrame:
    """Upper-case every header label and cell (Unicode, Vietnamese letters included)."""
    return rows.withColumn("header", F.transform("header", lambda lvl: F.transform(lvl, upper_text))).withColumn(
        "cells", F.transform("cells", upper_text)
    )


def upper_cells(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL texts of headers and cells with their upper case."""
    texts = F.concat(F.flatten(F.coalesce("header", F.array().cast("array<array<string>>"))), F.col("cells"))
    return (
        rows.select(F.explode(texts).alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
        .select("text", upper_text(F.col("text")).alias("upper_text"))
    )


def _dropped(header: Column, i: Column) -> Column:
    # Only the labels at this position are upper-cased, not the whole header once per position.
    labels = F.transform(header, lambda lvl: upper_text(F.get(lvl, i)))
    adjusted = F.coalesce(labels == F.array(*[F.lit(x) for x in ADJUSTED_PRICE_HEADER]), F.lit(False))
    blank = i.isin(BLANK_HEADER_POSITIONS) & F.forall(labels, lambda x: x.isNull() | (x == ""))
    return adjusted | blank


def kept_positions(header: Column, width: Column) -> Column:
    """Zero-based positions left after dropping the adjusted-price and blank trailing columns."""
    positions = F.when(width > 0, F.sequence(F.lit(0), width - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(positions, lambda i: ~_dropped(F.coalesce(header, F.array().cast("array<array<string>>")), i))


def drop_by_header(upper_rows: DataFrame) -> DataFrame:
    """Remove dropped columns from each upper-cased row: (page_id, row_idx, width, cells)."""
    keep = kept_positions(F.col("header"), F.size("cells"))
    cells = F.transform(keep, lambda i: F.get(F.col("cells"), i))
    return upper_rows.select("page_id", "row_idx", F.size(keep).alias("width"), cells.alias("cells"))


def name_by_position(dropped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of width 10 named RECORDED_DATE..LOWEST_PRICE and normalised; other widths are rejects."""
    good = dropped.where(F.col("width") == len(RAW_COLUMNS))
    named = good.select(
        "page_id", "row_idx", *[normalize_cell(F.get(F.col("cells"), i)).alias(c) for i, c in enumerate(RAW_COLUMNS)]
    )
    bad = dropped.where(F.col("width") != len(RAW_COLUMNS)).select("page_id", F.lit("bad_width").alias("reason")).distinct()
    return named, bad


def status_with_width(parsed: DataFrame) -> DataFrame:
    """Page status rows with the width left after dropping columns, and the reject reason."""
    st = page_status(parsed)
    kept = F.size(kept_positions(F.col("header"), F.coalesce("width", F.lit(0))))
    reason = (
        F.when(~F.col("has_html"), "no_html")
        .when(~F.col("found"), "no_table")
        .when(F.col("kept_width") != len(RAW_COLUMNS), "bad_width")
        .when(F.col("n_rows") == 0, "no_rows")
    )
    return st.withColumn("kept_width", kept).withColumn("reason", reason)


def extract_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw quote rows of every page whose table has exactly ten columns left."""
    keep = keep or []
    positions = kept_positions(F.col("header"), F.size("cells"))
    cells = F.transform(positions, lambda i: upper_text(F.get(F.col("cells"), i)))
    named = body_rows(parsed).where(F.size(positions) == len(RAW_COLUMNS)).select(*keep, "page_id", "row_idx", cells.alias("kept"))
    return named.select(
        *keep, "page_id", "row_idx", *[normalize_cell(F.get(F.col("kept"), i)).alias(c) for i, c in enumerate(RAW_COLUMNS)]
    )


def page_rejects(parsed: DataFrame) -> DataFrame:
    """Pages that yield no quote rows, with the first reason that applies."""
    return status_with_width(parsed).where(F.col("reason").isNotNull()).select("page_id", "index_code", "reason")


def filter_date_range(rows: DataFrame) -> DataFrame:
    """Rows whose record date lies inside their page's requested range (both ends included)."""
    start, end = parse_range_text(F.col("range_text"))
    d = parse_date(F.col("RECORDED_DATE"))
    out = rows.select("page_id", "row_idx", d.alias("recorded_date"), start.alias("range_start"), end.alias("range_end"))
    return out.where(
        F.col("recorded_date").isNotNull()
        & (F.col("range_start") <= F.col("range_end"))
        & F.col("recorded_date").between(F.col("range_start"), F.col("range_end"))
    )


def page_layouts(parsed: DataFrame) -> DataFrame:
    """Distinct header layouts of the fetched quote tables, and whether extraction can read them.

    A layout is the upper-cased header with the number of cells in a row. ``first_page_id`` is its
    earliest fetched page (ties: least id).
    """
    header = F.transform("header", lambda lvl: F.transform(lvl, upper_text))
    pages = page_status(parsed).where(F.col("n_rows") > 0).select("page_id", "index_code", "fetched_at", header.alias("header"), "width")
    grouped = pages.groupBy("header", "width").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct("index_code").alias("indices"),
        F.min(F.struct("fetched_at", "page_id")).alias("first"), F.max("fetched_at").alias("last_fetched"))
    readable = F.size(kept_positions(F.col("header"), F.col("width"))) == len(RAW_COLUMNS)
    return grouped.select(
        F.col("first.page_id").alias("first_page_id"), "header", "width", readable.alias("readable"), "pages", "indices",
        F.col("first.fetched_at").alias("first_fetched"), "last_fetched")


def refresh_report(parsed: DataFrame) -> DataFrame:
    """What the daily refresh does with every index and scheduled day, and why it fails.

    A page belongs to day D if it was asked for 'D - D'. The latest fetched page with rows decides:
    ``loaded`` when it has rows dated D, ``no_trading`` when all its rows are the placeholder,
    ``wrong_date`` otherwise. Without such a page the day is ``failed``, for the reason of its latest
    page. ``parsed`` is read twice, so pass pages that are written or cached.
    """
    keys = ["index_code", "page_id", "fetched_at", "range_text"]
    start, end = parse_range_text(F.col("range_text"))
    asked = parsed.where(start == end)
    date = F.col("RECORDED_DATE")
    rows = extract_rows(asked, keep=["index_code", "fetched_at", "range_text"]).select(
        *keys, F.lit(1).alias("row"), (parse_date(date) == start).alias("accepted"), date.eqNullSafe(F.lit(PLACEHOLDER_TEXT)).alias("placeholder"))
    pages = status_with_width(asked).select(*keys, "reason")
    per_page = pages.unionByName(rows, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("reason").alias("reason"), F.count("row").alias("rows"), F.count_if("accepted").alias("accepted"), F.min("placeholder").alias("closed"))
    best = F.max_by(F.struct("reason", "rows", "accepted", "closed"), F.struct(F.col("rows") > 0, "fetched_at", "page_id"))
    days = per_page.groupBy("index_code", start.alias("business_date")).agg(F.count(F.lit(1)).alias("pages"), best.alias("p"))
    outcome = F.when(F.col("p.rows") == 0, "failed").when(F.col("p.accepted") > 0, "loaded").when(F.col("p.closed"), "no_trading").otherwise("wrong_date")
    return days.select("index_code", "business_date", "pages", outcome.alias("outcome"), F.col("p.accepted").alias("rows_loaded"),
                       F.when(F.col("p.rows") == 0, F.col("p.reason")).alias("reason"))
