"""Date parsing, file stamps and business dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.schemas import SITE_DATE_FORMAT, STAMP_FORMAT

_MICROS_PER_DAY = 86_400_000_000


def parse_date(c: Column) -> Column:
    """Strict ``dd/MM/yyyy``: two-digit day and month, four-digit year, a real date, nothing around it."""
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, SITE_DATE_FORMAT))


def date_from_stamp(c: Column) -> Column:
    """Strict ``yyyyMMdd`` file stamp to a date; anything else gives NULL."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, STAMP_FORMAT))


def file_batch_date(object_key: Column) -> Column:
    """The batch date a raw file is named after: ``{prefix}{yyyyMMdd}.csv``, else NULL."""
    name = F.substring_index(object_key, "/", -1)
    stem = F.when(name.endswith(".csv"), F.substring(name, F.lit(1), F.length(name) - F.lit(4))).otherwise(name)
    return date_from_stamp(stem)


def landing_stamp(date_text: Column) -> Column:
    """Reverse the '/'-separated parts of a date text: ``05/01/2024`` gives ``20240105``.

    Text without '/' (such as the placeholder) comes back unchanged.
    """
    return F.array_join(F.reverse(F.split(date_text, "/")), "")


def request_stamp(range_text: Column) -> Column:
    """First ten characters of the requested range text without '/': ``ddMMyyyy``."""
    return F.replace(F.substring(range_text, 1, 10), F.lit("/"), F.lit(""))


def site_range_text(start: Column, end: Column) -> Column:
    """The site's range text ``dd/MM/yyyy - dd/MM/yyyy``; NULL when either end is NULL."""
    return F.concat(F.date_format(start, SITE_DATE_FORMAT), F.lit(" - "), F.date_format(end, SITE_DATE_FORMAT))


def parse_range_text(range_text: Column) -> tuple[Column, Column]:
    """Start and end dates of a ``dd/MM/yyyy - dd/MM/yyyy`` range text (NULL when it does not read so)."""
    ok = range_text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} - [0-9]{2}/[0-9]{2}/[0-9]{4}$")
    start = F.when(ok, parse_date(F.substring(range_text, 1, 10)))
    end = F.when(ok, parse_date(F.substring(range_text, 14, 10)))
    return start, end


def utc_date_micros(d: Column) -> Column:
    """Microseconds since the epoch of a date at 00:00 UTC."""
    return F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY)


def business_date(instant: Column, zone: Column, valid_zone: Column | None = None) -> Column:
    """Calendar date of an instant in an IANA time zone, whatever the session time zone.

    ``valid_zone`` guards the conversion so that an unknown zone name gives NULL
    instead of failing the job.
    """
    local = F.from_utc_timestamp(instant, zone)
    days = F.floor(F.unix_micros(local) / F.lit(_MICROS_PER_DAY)).cast("int")
    value = F.date_from_unix_date(days)
    return value if valid_zone is None else F.when(valid_zone, value)
