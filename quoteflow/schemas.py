"""Column names, schemas and fixed values shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten raw quote columns, in file order. Their spellings (MACHED, DEALED) are part of the raw file format.
RAW_COLUMNS = [
    "RECORDED_DATE",
    "CLOSE_PRICE",
    "INDEX_CHANGE",
    "MACHED_VOLUME",
    "MACHED_AMOUNT",
    "SELF_DEALED_VOLUME",
    "SELF_DEALED_AMOUNT",
    "OPEN_PRICE",
    "HIGHEST_PRICE",
    "LOWEST_PRICE",
]

# Raw columns that are plain numbers; CLOSE_PRICE becomes INDEX_SCORE when cleaned.
PLAIN_NUMBER_COLUMNS = [
    "MACHED_VOLUME",
    "MACHED_AMOUNT",
    "SELF_DEALED_VOLUME",
    "SELF_DEALED_AMOUNT",
    "OPEN_PRICE",
    "HIGHEST_PRICE",
    "LOWEST_PRICE",
]

# The ten typed value columns of a cleaned quote, in table order (after RECORDED_DATE).
VALUE_COLUMNS = [
    "INDEX_SCORE",
    "INDEX_CHANGE_VALUE",
    "INDEX_CHANGE_PERCENT",
    "MACHED_VOLUME",
    "MACHED_AMOUNT",
    "SELF_DEALED_VOLUME",
    "SELF_DEALED_AMOUNT",
    "OPEN_PRICE",
    "HIGHEST_PRICE",
    "LOWEST_PRICE",
]

CLEAN_COLUMNS = ["RECORDED_DATE"] + VALUE_COLUMNS

# Warehouse rows: the index code and the cleaned columns.
WAREHOUSE_COLUMNS = ["index_code"] + CLEAN_COLUMNS

# Text the quote site puts in every cell of a day without trading ("no matching results").
PLACEHOLDER_TEXT = "KHÔNG CÓ KẾT QUẢ PHÙ HỢP"

# Cell texts that the table reader turns into NULL (case matters).
NA_TOKENS = [
    "",
    "NA",
    "N/A",
    "NULL",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Id of the quote table on the fetched pages.
DEFAULT_TABLE_ID = "owner-contents-table"

# Upper-cased two-level header of the adjusted-price column, which extraction drops.
ADJUSTED_PRICE_HEADER = ["GIÁ (NGHÌN VNĐ)", "ĐIỀU CHỈNH"]

# Zero-based positions of the two blank-headed trailing columns, which extraction drops.
BLANK_HEADER_POSITIONS = [11, 12]

# Date formats: file stamps, SQL dates and the quote site's day-first dates.
STAMP_FORMAT = "yyyyMMdd"
SQL_DATE_FORMAT = "yyyy-MM-dd"
SITE_DATE_FORMAT = "dd/MM/yyyy"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [T.StructField("RECORDED_DATE", T.DateType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in VALUE_COLUMNS]
)

WAREHOUSE_SCHEMA = T.StructType([T.StructField("index_code", T.StringType(), True)] + CLEAN_SCHEMA.fields)

CLEANED_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("index_code", T.StringType(), True),
    ]
    + CLEAN_SCHEMA.fields
)
