"""Day arithmetic that does not depend on the session time zone.

Days are cut in UTC: a timestamp's day is its count of whole UTC days since
the epoch, which `unix_micros` gives exactly whatever `spark.sql.session.timeZone`
says. All of these are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def day_end(day: Column) -> Column:
    """end(d): the UTC midnight that starts d + 1, as a timestamp."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * F.lit(MICROS_PER_DAY))


def date_key(day: Column, origin: dt.date) -> Column:
    """Calendar key of a day: days since the calendar origin, plus one."""
    return (F.datediff(day, F.lit(origin)) + 1).cast("long")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_years(day: dt.date, years: int) -> dt.date:
    """Same month and day `years` later; 29 February falls back to the 28th."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)
