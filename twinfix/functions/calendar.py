"""Calendar helpers: run months, ten-day periods and whole-unit time gaps.

Times are interpreted in UTC; job entry points pin the session time zone to
UTC (see ``twinfix.session.ensure_utc``) so that day numbers and month edges
do not depend on where the driver runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift a first-of-month date by whole months."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def run_months(as_of: dt.date, months: int = 6) -> list[dt.date]:
    """First days of the ``months`` full months before the month of ``as_of``.

    The month of ``as_of`` itself is left out, so runs on the 1st and the 9th
    of one month cover the same months.
    """
    end = first_of_month(as_of)
    return [add_months(end, -k) for k in range(months, 0, -1)]


def run_window(as_of: dt.date, months: int = 6) -> tuple[dt.date, dt.date]:
    """Half-open date range ``[start, end)`` covering the run months."""
    end = first_of_month(as_of)
    return add_months(end, -months), end


def snapshot_month(as_of: dt.date) -> dt.date:
    """The snapshot month a run reads: the month before the month of ``as_of``."""
    return add_months(first_of_month(as_of), -1)


def ts_lit(day: dt.date | dt.datetime) -> Column:
    """A wall-clock UTC date or time as a timestamp literal (session time zone is UTC).

    The value goes through its text form, so the driver's own time zone
    plays no part.
    """
    if not isinstance(day, dt.datetime):
        day = dt.datetime(day.year, day.month, day.day)
    return F.lit(day.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def ten_day_period(ts: str | Column) -> Column:
    """1 for days 1-10, 2 for days 11-20 and 3 for days 21-31 of the month."""
    day = F.dayofmonth(_c(ts))
    return (
        F.when(day <= 10, F.lit(1)).when(day <= 20, F.lit(2)).otherwise(F.lit(3)).cast("int")
    )


def abs_gap_micros(t1: str | Column, t2: str | Column) -> Column:
    return F.abs(F.unix_micros(_c(t1)) - F.unix_micros(_c(t2)))


def abs_gap_minutes(t1: str | Column, t2: str | Column) -> Column:
    """Absolute gap in whole minutes, truncated (60 min 59 s gives 60)."""
    return F.floor(abs_gap_micros(t1, t2) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def abs_gap_seconds(t1: str | Column, t2: str | Column) -> Column:
    """Absolute gap in whole seconds, truncated."""
    return F.floor(abs_gap_micros(t1, t2) / F.lit(MICROS_PER_SECOND)).cast("bigint")
