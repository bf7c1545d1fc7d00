"""Gap filling for daily time series, and lookups keyed by date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillhouse.dates import DateRange
from tillhouse.operators.frames import literal_frame


def fill_calendar(
    df: DataFrame, keys: Sequence[str], date_col: str, date_range: DateRange | None
) -> DataFrame:
    """Add a row with zero-filled measures for each date in `date_range` missing from a series.

    `df` must have at most one row per key and date, all within `date_range`, which is None for
    an empty table. Each row generates the missing dates up to the next row, which avoids a join
    against a date spine.
    """
    measure_cols = [name for name in df.columns if name not in (*keys, date_col)]
    if date_range is None:
        return df.select(*keys, date_col, *measure_cols)
    window = Window.partitionBy(*keys).orderBy(date_col)
    is_first = lag(date_col).over(window).isNull()
    with_bounds = df.withColumns(
        {
            "_from": when(is_first, lit(date_range.first)).otherwise(col(date_col)),
            "_to": coalesce(
                date_sub(lead(date_col).over(window), 1), lit(date_range.last)
            ),
        }
    )
    is_observed = col("_day") == col(date_col)
    return with_bounds.withColumn("_day", explode(sequence("_from", "_to"))).select(
        *keys,
        col("_day").alias(date_col),
        *(
            when(is_observed, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )


def with_date_lookups(
    df: DataFrame, date_col: str, **mappings: Mapping[date | None, int]
) -> DataFrame:
    """Add one column per mapping, looked up by `date_col`. A None key matches null dates."""
    entries = (
        {"_date": day} | {name: by_date.get(day) for name, by_date in mappings.items()}
        for day in set().union(*mappings.values())
    )
    schema = ", ".join(["_date date", *(f"{name} bigint" for name in mappings)])
    # Safe to broadcast: one row per date, which the caller already holds in driver memory.
    lookup = broadcast(literal_frame(df.sparkSession, entries, schema))
    return df.join(lookup, col(date_col).eqNullSafe(col("_date")), "left").drop("_date")
