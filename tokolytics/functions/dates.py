"""Dates of orders: creation time parsing, calendar keys and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the export's creation time.
CREATED_AT_PATTERN = "yyyy-MM-dd HH:mm"


def parse_created_at(raw: Column) -> Column:
    """Creation time text ``yyyy-MM-dd HH:mm`` to timestamp; anything else gives NULL."""
    return F.try_to_timestamp(raw, F.lit(CREATED_AT_PATTERN))


def date_key(d: Column) -> Column:
    """Calendar key ``yyyymmdd`` as int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d: Column) -> Column:
    """Month label ``yyyy-MM``."""
    return F.date_format(d, "yyyy-MM")


def iso_day_of_week(d: Column) -> Column:
    """1 = Monday to 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def year_month_of_key(key):
    """Month label ``yyyy-MM`` of a ``yyyymmdd`` calendar key."""
    text = key.cast("string")
    return F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2))
