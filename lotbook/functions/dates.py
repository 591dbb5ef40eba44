"""Date expressions.

Vendor reports carry spreadsheet serial dates: a DOUBLE counting days from
1899-12-30, with the fraction giving the time of day. Snapshot times are UTC
instants. Every function here returns a Column and stays inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIAL_EPOCH = "1899-12-30"
# Serials outside this range do not give a calendar date (years 1 to 9999).
SERIAL_MIN = -693593.0
SERIAL_MAX = 2958465.0
_DAY_MICROS = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def serial_is_malformed(c) -> Column:
    """True for a serial that is present and not NaN but gives no date."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & ((c < SERIAL_MIN) | (c >= SERIAL_MAX + 1))


def serial_to_date(c) -> Column:
    """Serial day number to DATE: 1899-12-30 plus floor(serial) days.

    NULL and NaN give NULL, so do serials outside the calendar range; use
    ``serial_is_malformed`` to find those before they are dropped.
    """
    c = _col(c)
    days = F.when(~serial_is_malformed(c), F.floor(F.nanvl(c, F.lit(None).cast("double"))))
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days.cast("int"))


def report_date(path) -> Column:
    """First ``YYYY-MM-DD`` substring of a file path that is a real date, else NULL; substrings may overlap."""
    shaped = F.regexp_extract_all(_col(path), F.lit(r"(?=(\d{4}-\d{2}-\d{2}))"), 1)
    parsed = F.transform(shaped, lambda s: F.try_to_date(s, "yyyy-MM-dd"))
    return F.get(F.filter(parsed, lambda d: d.isNotNull()), 0)


def week_start(d) -> Column:
    """Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_MICROS)).cast("int"))


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def utc_day_range(ts, day) -> Column:
    """``ts`` falls on the UTC day ``day``, written as a range on the raw column.

    A range on the stored timestamp reaches the Parquet reader as a pushed
    filter (row-group skipping), which ``to_date(ts) = day`` would not.
    """
    day = _as_date(day)
    lo = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=1)
    ts = _col(ts)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def week_bounds(today=None, start=None, end=None) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week holding ``today`` (UTC); either may be overridden."""
    today = _as_date(today) if today is not None else dt.datetime.now(dt.timezone.utc).date()
    monday = today - dt.timedelta(days=today.weekday())
    return (_as_date(start) if start is not None else monday,
            _as_date(end) if end is not None else monday + dt.timedelta(days=6))
