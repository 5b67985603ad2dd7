"""Text normalisation of table cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.schemas import NA_TOKENS

# A whole number with optional sign, thousands commas and decimals, e.g. 1,128.54.
_NUMERIC_WITH_COMMAS = r"^[+-]?[0-9][0-9,]*(\.[0-9]+)?$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_space(c: Column) -> Column:
    """Turn every run of Unicode white space into one blank and trim the ends."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def normalize_cell(c: Column) -> Column:
    """Normalise cell text as the table reader does.

    White space is collapsed and trimmed; commas are stripped only when the whole
    cell is a number (``1,128.54`` but not ``1,204.50(9.10 %)``); the empty string
    and NA tokens become NULL. ``NAN``, ``INFINITY`` and ``-`` are kept.
    """
    s = collapse_space(c)
    s = F.when(s.rlike(_NUMERIC_WITH_COMMAS), F.regexp_replace(s, ",", "")).otherwise(s)
    return F.when(~s.isin(NA_TOKENS), s)


def upper_text(c: Column) -> Column:
    """Unicode upper case with full mapping (đ becomes Đ, ß becomes SS)."""
    return F.upper(c)
