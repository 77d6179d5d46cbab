"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Several built-in functions, such as ``date_trunc`` and ``unix_timestamp``, first convert to the
session time zone, which shifts values around DST transitions. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, month, trunc, year

# Time buckets start at the minimum datetime, so bucket indexes are never negative.
_ORIGIN = datetime.min


def timestamp_lit(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is treated as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def truncate_to_day(time_col: str) -> Column:
    """Truncate a timestamp column to its date."""
    return col(time_col).cast("date")


def truncate_to_period(time_col: str, unit: str) -> Column:
    """Return the first day of a timestamp's ``week``, ``month``, ``quarter`` or ``year``."""
    return trunc(truncate_to_day(time_col), unit)


def month_index(time_col: Column) -> Column:
    """Return the number of months since year 0 for a date or timestamp."""
    day = time_col.cast("date")
    return 12 * year(day) + month(day) - 1


def units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``."""
    return call_function("div", end - start, interval_lit(unit))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from ``start_col`` to ``end_col``."""
    return units_between(col(start_col), col(end_col), timedelta(seconds=1))


def time_bucket_index(time_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return units_between(timestamp_lit(_ORIGIN), col(time_col), width)


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_lit(_ORIGIN) + interval_lit(width) * bucket_index
