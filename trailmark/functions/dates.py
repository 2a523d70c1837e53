"""Date arithmetic and calendar labels.

Elapsed time is measured in microseconds and divided, so 7 days 6 hours is
7.25 days rather than the 7 that ``datediff`` would report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp without time zone literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def days_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional days."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional hours."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_HOUR)


def iso_year(d: Column) -> Column:
    """ISO week-numbering year, which differs from the calendar year around 1 January."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week_label(d: Column, sep: str = "-") -> Column:
    """ISO year, a separator and the two-digit ISO week: '2026-53' or '2026-W53'."""
    return F.concat(iso_year(d).cast("string"), F.lit(sep), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def year_month_key(d: Column) -> Column:
    """yyyyMM as an integer."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def event_day(event_date: Column, event_timestamp: Column) -> Column:
    """Calendar date of the event: its event_date, else its timestamp."""
    return F.coalesce(F.to_date(event_date), F.to_date(event_timestamp))
