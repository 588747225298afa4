"""Typed reads of text columns. Unreadable text becomes null and the row stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from recurra.functions.text import _col, strip_ws

# An optionally signed decimal: digits with an optional point and fraction, or a point and
# fraction, optionally followed by an exponent. NaN and infinity are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A date yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Texts read as true by read_truthy (after trimming and lower-casing); anything else is false.
TRUTHY = ("true", "1", "1.0", "yes")

MICROS_PER_DAY = 86_400_000_000


def read_number(c: Column | str) -> Column:
    """Double value of a decimal text after trimming white space; null if it is not one."""
    t = strip_ws(_col(c))
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def read_timestamp(c: Column | str) -> Column:
    """timestamp_ntz of a trimmed yyyy-MM-dd[( |T)HH:mm:ss] text; null for other text or
    impossible dates such as 2023-02-30."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def read_truthy(c: Column | str) -> Column:
    """Non-null boolean: true for 'true', '1', '1.0', 'yes' in any case and padding."""
    return F.coalesce(F.lower(strip_ws(_col(c))).isin(*TRUTHY), F.lit(False))


def ntz_lit(value: dt.date | dt.datetime) -> Column:
    """A timestamp_ntz literal with exactly this wall-clock time (a date means its midnight).
    Built from ISO text so neither the driver's nor the session's time zone can shift it."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _ts_lit(value: dt.date | dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ntz_lit(value)


def whole_days_between(start: Column | str, end: dt.date | dt.datetime | Column) -> Column:
    """Whole days from start to end, rounded down (negative when start is later); null with start.
    A date end means its midnight."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _ts_lit(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")
