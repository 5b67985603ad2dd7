"""Column expressions: every function takes and returns a ``Column`` and runs JVM-side."""

from quoteflow.functions.dates import (
    business_date,
    date_from_stamp,
    file_batch_date,
    landing_stamp,
    parse_date,
    request_stamp,
    site_range_text,
)
from quoteflow.functions.numbers import change_percent, change_value, parse_double
from quoteflow.functions.text import normalize_cell, upper_text

__all__ = [
    "business_date",
    "change_percent",
    "change_value",
    "date_from_stamp",
    "file_batch_date",
    "landing_stamp",
    "normalize_cell",
    "parse_date",
    "parse_double",
    "request_stamp",
    "site_range_text",
    "upper_text",
]
