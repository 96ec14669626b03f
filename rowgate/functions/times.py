"""Arithmetic on ``timestamp_ntz`` that does not depend on the session's time zone."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval

Period = tuple[date | None, date | None]
"""A half-open date range ``[start, end)``, where None means unbounded."""


def start_of_day(day: date) -> Column:
    """Return midnight at the start of the given date as ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def split_into_periods(boundaries: Sequence[date]) -> list[Period]:
    """Return consecutive periods split at the given dates, with the first and last unbounded."""
    return list(pairwise([None, *sorted(boundaries), None]))


def is_in_period(timestamp: Column, period: Period) -> Column:
    """Check whether a timestamp falls within a period."""
    start, end = period
    condition = lit(True)
    if start is not None:
        condition &= timestamp >= start_of_day(start)
    if end is not None:
        condition &= timestamp < start_of_day(end)
    return condition


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(hours=lit(count))


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to a later ``end``, rounded down."""
    return (end - start).cast("bigint")
