"""Arithmetic on date and ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    dayofmonth,
    lit,
    month,
    trunc,
    when,
    year,
)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight on that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def cast_to_date(column: str) -> Column:
    return col(column).cast("date")


def in_date_range(column: str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is in an inclusive date range, allowing Parquet filter pushdown."""
    end = last_day + timedelta(days=1)
    return (col(column) >= timestamp_literal(first_day)) & (
        col(column) < timestamp_literal(end)
    )


def month_start(column: str) -> Column:
    """Truncate to the first day of the month. Group by this, then format the few result rows."""
    return trunc(cast_to_date(column), "month")


def month_label(column: str) -> Column:
    return date_format(column, "yyyy-MM")


def month_index(column: str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(column) * 12 + month(column)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (col(end) - col(start)).cast("decimal(18,6)")


def hours_between(start: str, end: str) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def time_bucket(column: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of length ``duration`` containing the timestamp."""
    origin = timestamp_literal(date.min)
    bucket_index = call_function("div", col(column) - origin, lit(duration))
    return origin + lit(duration) * bucket_index


def age_years(date_of_birth: str, day: date) -> Column:
    """Return the age in completed years on ``day``, or null if the birth date is null or later.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    dob = col(date_of_birth)
    before_birthday = month(dob) * 100 + dayofmonth(dob) > day.month * 100 + day.day
    return when(dob <= lit(day), day.year - year(dob) - before_birthday.cast("int"))
