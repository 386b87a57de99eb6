"""Local-time and calendar helpers.

Source timestamps are zone-less UTC hours. Local time is derived with
``convert_timezone`` on explicit zones, so results never depend on the
session time zone. Range filters convert the *bounds* to UTC instead of the
column, which keeps them as literal comparisons that reach the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_MODES = ("MTD", "QTD", "YTD")


def local_time(ts: Column | str, zone: str) -> Column:
    """A UTC timestamp_ntz moved to wall-clock time in ``zone``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col)


def local_date(ts: Column | str, zone: str) -> Column:
    return F.to_date(local_time(ts, zone))


def calendar_parts(date_col: Column | str) -> list[Column]:
    """Integer year, quarter and month of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month")]


def utc_bound(day: dt.date, zone: str) -> Column:
    """Local midnight starting ``day``, expressed as a UTC timestamp_ntz literal
    (folded to a constant by the optimizer)."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), F.lit(day.isoformat()).cast("timestamp_ntz"))


def local_days_predicate(ts: Column | str, start: dt.date, end: dt.date, zone: str) -> Column:
    """Hours from local midnight on ``start`` up to, not including, local midnight
    after ``end``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= utc_bound(start, zone)) & (col < utc_bound(end + dt.timedelta(days=1), zone))


def shift_years(day: dt.date, years: int) -> dt.date:
    """Calendar-year shift; 29 February becomes the 28th when needed."""
    y = day.year + years
    return day.replace(year=y, day=min(day.day, calendar.monthrange(y, day.month)[1]))


def period_start(as_of: dt.date, mode: str) -> dt.date:
    """First day of the month, quarter or year containing ``as_of``."""
    if mode == "MTD":
        return as_of.replace(day=1)
    if mode == "QTD":
        return as_of.replace(month=3 * ((as_of.month - 1) // 3) + 1, day=1)
    if mode == "YTD":
        return as_of.replace(month=1, day=1)
    raise ValueError(f"unknown period mode {mode!r}; expected one of {PERIOD_MODES}")


def quarter_start(day: dt.date) -> dt.date:
    return period_start(day, "QTD")


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of every month from ``start``'s month to ``end``'s month."""
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def month_key(year: Column | str, month: Column | str) -> Column:
    """First day of a month from integer year and month columns."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1))
