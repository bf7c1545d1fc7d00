"""Helpers for parsing run dates, building date ranges and collecting dates from DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

MIN_LOAD_DATE = date(1970, 1, 1)


def parse_day(day: date | str) -> date:
    """Parse a YYYY-MM-DD date, raising `ValueError` for anything else."""
    text = str(day)
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of(cls, first: date | str, last: date | str | None = None) -> DateRange:
        """Create a range from dates or date strings; `last` defaults to `first`."""
        return cls(parse_day(first), parse_day(first if last is None else last))

    @classmethod
    def ending(cls, last: date, num_days: int) -> DateRange:
        """Create a range of `num_days` days ending on `last`."""
        return cls(last - timedelta(num_days - 1), last)

    @classmethod
    def spanning(cls, dates: Iterable[date | None]) -> DateRange | None:
        """Return the smallest range covering the non-null `dates`, or None if there are none."""
        non_null_dates = [day for day in dates if day is not None]
        return cls(min(non_null_dates), max(non_null_dates)) if non_null_dates else None

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    def covers(self, column: str) -> Column:
        """Return a predicate that is true when a date column falls within the range."""
        return col(column).between(self.first, self.last)


def distinct_dates(
    df: DataFrame, column: str | Column = "load_date"
) -> set[date | None]:
    """Collect a column's distinct dates. Their cardinality is bounded regardless of table size."""
    return {day for (day,) in df.select(column).distinct().collect()}


def date_span(df: DataFrame, column: str | Column = "load_date") -> DateRange | None:
    """Return the range from a column's minimum to maximum date, or None if it has no dates."""
    return DateRange.spanning(df.agg(F.min(column), F.max(column)).first())


def latest_load_date(df: DataFrame) -> date:
    """Return the latest `load_date`, or `MIN_LOAD_DATE` if there is none."""
    date_range = date_span(df)
    return date_range.last if date_range else MIN_LOAD_DATE
