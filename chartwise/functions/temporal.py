"""Run-time arithmetic and time-window predicates.

All bounds are computed once on the driver from the run time and enter the
plan as ``timestamp_ntz`` literals, so Catalyst folds them and pushes the
resulting range filters into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chartwise import config

_FMT = "%Y-%m-%d %H:%M:%S"


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse a run time given as text, date or datetime (zone-less)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    for fmt in (_FMT, "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a run time: {value!r}")


def resolve_as_of(spark: SparkSession | None, as_of=None) -> dt.datetime:
    """The run time: the argument, else the session's ``chartwise.as_of``, else the default."""
    if as_of is not None:
        return to_datetime(as_of)
    if spark is not None:
        configured = spark.conf.get("chartwise.as_of", None)
        if configured:
            return to_datetime(configured)
    return to_datetime(config.DEFAULT_AS_OF)


def midnight(as_of) -> dt.datetime:
    """Midnight starting the run time's date (the warehouse's ``current_date``)."""
    t = to_datetime(as_of)
    return dt.datetime(t.year, t.month, t.day)


def days_before(as_of, days: int) -> dt.datetime:
    """Midnight ``days`` days before the run date."""
    return midnight(as_of) - dt.timedelta(days=days)


def days_after(as_of, days: int) -> dt.datetime:
    """Midnight ``days`` days after the run date."""
    return midnight(as_of) + dt.timedelta(days=days)


def months_before(as_of, months: int) -> dt.datetime:
    """The run time shifted back by calendar months, same time of day.

    A day that does not exist in the target month becomes its last day, as
    ``add_months`` does.
    """
    t = to_datetime(as_of)
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def fmt(value) -> str:
    """Render a run-time value the way both Spark and DuckDB parse it."""
    return to_datetime(value).strftime(_FMT)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal (no session zone involved)."""
    return F.lit(fmt(value)).cast("timestamp_ntz")


def sql_ts(value) -> str:
    """A SQL timestamp literal for reference queries."""
    return f"TIMESTAMP '{fmt(value)}'"


def current_rows(valid_until: Column, status: Column, as_of,
                 accepted=config.ACCEPTED_STATUSES) -> Column:
    """Current, accepted versions: validity ends after the run date's midnight.

    A version that expired earlier on the run date still counts; NULL
    validity fails.
    """
    return (valid_until > ts_lit(midnight(as_of))) & status.isin(*accepted)


def open_at(end: Column, at: Column) -> Column:
    """Still open at ``at``: the end is NULL or not before it."""
    return end.isNull() | (end >= at)


def within_next(c: Column, as_of, days: int) -> Column:
    """From the run date's midnight to midnight ``days`` days on, both inclusive."""
    return c.between(ts_lit(midnight(as_of)), ts_lit(days_after(as_of, days)))


def month_start(c: Column) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(F.to_date(c), "month")
