"""SCD Type 2 history: versions are valid from `valid_from` (inclusive) to `valid_to` (exclusive).

Each window partition holds one key's snapshots. Cleaning leaves one snapshot per key and daily
load, so partition size is bounded by the number of days, regardless of duplicates in raw files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
)

from tillhouse.dates import DateRange
from tillhouse.functions.keys import sort_hash
from tillhouse.functions.times import date_of, end_of_time
from tillhouse.operators.dedup import ascending
from tillhouse.operators.frames import (
    filter_not_null,
    group_within_partitions,
    union_all,
)

_PERIOD_DAYS = 7
_MAX_PERIODS = 520


def timeline_window(
    key: str, tie_breakers: Sequence[str] = (), within: Sequence[str] = ()
) -> WindowSpec:
    """Return a window partitioned by `within` and `key`, ordered by `valid_from`, nulls last."""
    return Window.partitionBy(*within, key).orderBy(
        *ascending(["valid_from", *tie_breakers])
    )


def _differs_from_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return true for the first row and any row that differs from the previous one (null-safe)."""
    values = struct(*columns)
    return ~values.eqNullSafe(lag(values).over(window))


def deduplicate_snapshots(
    snapshots: DataFrame, key: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Keep the first snapshot per key and `valid_from`, ordered by `tie_breakers`.

    Partitions by the key alone, so `with_validity` can follow without another shuffle.
    """
    is_new_version = _differs_from_previous(
        ["valid_from"], timeline_window(key, tie_breakers)
    )
    return (
        group_within_partitions(snapshots, key)
        .withColumn("_opens", is_new_version)
        .filter("_opens")
        .drop("_opens")
    )


def next_valid_from(key: str) -> Column:
    """Return the `valid_from` of the key's next version, or null for its last version."""
    return lead("valid_from").over(timeline_window(key))


def with_validity(versions: DataFrame, key: str) -> DataFrame:
    """Set `valid_to` to the start of the next version and flag open versions as `is_current`."""
    return _close_versions(versions, next_valid_from(key))


def _close_versions(versions: DataFrame, end_time: Column) -> DataFrame:
    next_start = col("_successor")
    return (
        versions.withColumn("_successor", end_time)
        .withColumns(
            {
                "valid_to": coalesce(next_start, end_of_time()),
                "is_current": next_start.isNull(),
            }
        )
        .drop("_successor")
    )


def versions_by_week(
    snapshots: DataFrame, key: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the same rows as `deduplicate_snapshots` then `with_validity`, clustered by week.

    Range partitioning by week and key leaves few dates per task, so the result can be written
    partitioned by date without a second shuffle. To close a week's last version, a sentinel row
    carries the timestamp of the key's next snapshot. `snapshots` is read three times.
    """
    weekly = snapshots.withColumn("_week", trunc(date_of("valid_from"), "week"))
    first_per_week = weekly.groupBy(key, "_week").agg(
        F.min("valid_from").alias("valid_from")
    )
    sentinels = first_per_week.withColumns(
        {"valid_from": next_valid_from(key), "_is_end": lit(True)}
    )
    partitioned = union_all(
        [weekly, filter_not_null(sentinels, "valid_from")]
    ).repartitionByRange("_week", key)

    week_window = timeline_window(key, tie_breakers, within=["_week"])
    flagged = partitioned.withColumn(
        "_opens", _differs_from_previous(["valid_from"], week_window)
    )
    versions = _close_versions(
        flagged.filter("_opens"), lead("valid_from").over(week_window)
    )
    return versions.filter(col("_is_end").isNull()).drop("_week", "_is_end", "_opens")


def collapse_unchanged(
    versions: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions with equal `tracked_columns` into the first of them.

    Versions with a null `valid_from` are dropped. The added `snapshots` column counts the input
    versions merged into each row.
    """
    window = timeline_window(key)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = filter_not_null(versions, "valid_from").withColumns(
        {
            "_opens": _differs_from_previous(tracked_columns, window),
            "_number": row_number().over(window),
            "_beyond_last": count("*").over(full_window) + 1,
        }
    )
    snapshot_count = coalesce(lead("_number").over(window), "_beyond_last") - col(
        "_number"
    )
    changes = with_validity(flagged.filter("_opens"), key).withColumn(
        "snapshots", snapshot_count
    )
    return changes.drop("_opens", "_number", "_beyond_last")


def point_in_time_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    at: str,
    columns: Sequence[str],
    calendar: DateRange | None,
) -> DataFrame:
    """Add `columns` from the dimension version valid at each fact's time, or nulls if none is.

    A fact on a version boundary matches the newer version. No facts are duplicated or dropped.
    Facts with a null key cannot match and bypass the join.

    Joining on the key alone would compare each fact with all versions of its key and send a hot
    key to a single partition. The range join is therefore binned by week: each version is
    exploded into the weeks it overlaps, and facts join on their own week. `calendar` is the date
    range over which versions were loaded. Times outside it are clamped to its first or last week,
    which bounds the number of bins for open versions. The result is the same for any calendar,
    including None.
    """
    periods = sequence(
        _period_index("valid_from", calendar), _period_index("valid_to", calendar)
    )
    versions = filter_not_null(dimension, "valid_from").select(
        col(key).alias("_key"),
        explode(periods).alias("_period"),
        col("valid_from").alias("_from"),
        col("valid_to").alias("_to"),
        *columns,
    )
    period = _period_index(at, calendar)
    join_conditions = [
        sort_hash(key, period) == sort_hash("_key", "_period"),
        col(key) == col("_key"),
        period == col("_period"),
        col(at) >= col("_from"),
        col(at) < col("_to"),
    ]
    joined = filter_not_null(facts, key).join(
        versions.hint("merge"), join_conditions, "left"
    )
    return union_all(
        [joined.select(*facts.columns, *columns), facts.filter(col(key).isNull())]
    )


def _period_index(time_column: str, calendar: DateRange | None) -> Column:
    """Return a timestamp's week index in `calendar`, using wider bins if it exceeds ten years."""
    if calendar is None:
        return lit(0)
    day_offset = datediff(date_of(time_column), lit(calendar.first))
    clamped_offset = least(greatest(day_offset, lit(0)), lit(len(calendar) - 1))
    return floor(
        clamped_offset / max(_PERIOD_DAYS, math.ceil(len(calendar) / _MAX_PERIODS))
    )
