"""Expressions for timezone-naive timestamps.

Source timestamps have no time zone. They are stored as TIMESTAMP_NTZ and only used in operations
that ignore the session time zone, so neither it nor daylight saving time can change a row's date.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace, trunc, when

# Sentinel end timestamp for the validity interval of a current dimension row.
END_OF_TIME = "9999-12-31 23:59:59"

_STARTS_WITH_FULL_DATE = r"^\s*(?!0000)\d{4}-\d\d?-\d"
_ZONE_AFTER_MINUTES = r"([T ]\d\d(?::\d\d)?)(?:Z|[+-]\d\d(?::?\d\d)?)\s*$"


def parse_time(column: str) -> Column:
    """Parse an ISO 8601 string, ignoring padding and any time zone suffix; null if invalid.

    Spark's cast alone would interpret a number such as '202603' as a year. The regex that rejects
    this costs as much as the cast, so strings in the standard format skip it. The cast also only
    accepts a time zone after seconds, so other zone suffixes are stripped for a second attempt.
    """
    text = col(column)
    is_standard_format = (
        (text >= "1") & (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    )
    without_zone = regexp_replace(text, _ZONE_AFTER_MINUTES, "$1")
    timestamp = coalesce(
        text.try_cast("timestamp_ntz"), without_zone.try_cast("timestamp_ntz")
    )
    return when(is_standard_format | text.rlike(_STARTS_WITH_FULL_DATE), timestamp)


def date_of(column: str | Column) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("date")


def month_of(column: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def end_of_time() -> Column:
    return lit(END_OF_TIME).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)").cast("double")


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column's value is in `dates`, where None matches null."""
    non_null_dates = [day for day in dates if day is not None]
    return when(col(column).isNull(), None in dates).otherwise(
        col(column).isin(non_null_dates)
    )
