"""Parsing of the raw price, volume and change text into doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.functions.text import trim_space

# Plain or scientific decimal notation with an optional sign.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite values, in any case.
_SPECIAL = r"(?i)^(-?infinity|nan)$"
# '(' spaces, signed number with optional thousands commas and decimals, spaces '%' spaces ')'.
_PERCENT = r"\(\s*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?)\s*%\s*\)"


def parse_double(c: Column) -> Column:
    """Text to double: plain or scientific notation, or INFINITY / -INFINITY / NAN.

    Surrounding white space is ignored. Anything else (thousands commas, '-',
    words, the empty string) gives NULL, so no row ever fails the job.
    """
    t = trim_space(c)
    return F.when(t.rlike(_DECIMAL) | t.rlike(_SPECIAL), t.try_cast("double"))


def change_value(c: Column) -> Column:
    """The number before the first '(' of text like ``-1,204.50(-9.10 %)``; NULL without '('."""
    before = F.substring_index(c, "(", 1)
    return F.when(F.instr(c, "(") > 0, parse_double(F.regexp_replace(before, ",", "")))


def change_percent(c: Column) -> Column:
    """The finite number inside the parentheses of ``4.25(0.38 %)``, not divided by 100.

    Non-finite percents such as ``(INFINITY %)`` or ``(NAN %)`` do not match and give NULL.
    """
    found = F.regexp_extract(c, _PERCENT, 1)
    return F.when(found != "", F.regexp_replace(found, ",", "").try_cast("double"))
