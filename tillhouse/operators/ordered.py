"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by customer or session processes each group in one task, which stalls on hot
keys such as the in-store account or a crawler. `with_running_aggregates` returns the same results
as such a window, but works like a parallel prefix sum:

1. Sample the input to find hot groups and boundaries that split them into even slices.
2. Apply the window within each slice. A regular group is a single slice.
3. Aggregate each slice of a hot group into one row, and carry those partial aggregates forward
   into the later slices.

Sampling only affects load balancing. Any set of boundaries gives the same, exact result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions.conditions import all_of
from tillhouse.functions.keys import sort_hash
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# A group is hot if its row count exceeds both this setting and the average per shuffle task.
MIN_HOT_ROWS_KEY = "spark.tillhouse.minHotGroupRows"
_DEFAULT_MIN_HOT_ROWS = "50000"

# Keep slices much smaller than a task so that hash partitioning balances the load.
_SLICES_PER_TASK = 8
_SAMPLED_ROWS_PER_SLICE = 16
MAX_SLICE_BOUNDARIES = 16_384

_SLICE = "_slice"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group's ordered rows. Nulls are ignored."""

    value: Column
    additive: bool
    includes_current: bool = True

    def accumulate(self, values: Column) -> Column:
        return F.sum(values) if self.additive else last(values, ignorenulls=True)

    def along(self, window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_current else -1
        )
        return self.accumulate(self.value).over(cumulative_window)

    def of_whole_slice(self, sort_key: Column, descending: bool) -> Column:
        if self.additive:
            return F.sum(self.value)
        last_by = min_by if descending else max_by
        return last_by(self.value, when(self.value.isNotNull(), sort_key))

    def continued(self, carry: Column, slice_value: Column) -> Column:
        coalesced = coalesce(slice_value, carry)
        return coalesce(carry + slice_value, coalesced) if self.additive else coalesced


def running_total(value: Column) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(value, additive=True)


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_total(lit(1))


def last_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(value, additive=False)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, additive=False, includes_current=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates per group, sorted by `order_by` with null as the smallest value.

    Each step maps new column names to aggregates and may reference columns from earlier steps.
    All steps share one shuffle of the rows. The input is also counted and sampled eagerly, so it
    should be cheap to read: a stored or materialised table.
    """
    sort_key = struct(xxhash64(*keys).alias("_group"), *order_by)
    boundaries = _choose_slice_boundaries(df.select(sort_key.alias("place")))
    is_hot = sort_key["_group"].isin(
        sorted({boundary.group for boundary in boundaries})
    )
    df = _with_slice(
        df, when(is_hot, sort_key), [boundary.place for boundary in boundaries]
    )
    df = df.withColumn("_hash", sort_hash(*keys, _SLICE))

    direction = desc if descending else asc
    slice_window = Window.partitionBy("_hash", *keys, _SLICE).orderBy(
        *map(direction, order_by)
    )
    for step in steps:
        aggregated = df.withColumns(
            {name: step[name].along(slice_window) for name in step}
        )
        if boundaries:
            carries = materialize(
                _compute_carries(df.filter(is_hot), keys, order_by, step, descending)
            )
            aggregated = _apply_carries(aggregated, carries, keys, step)
        df = aggregated
    return df.drop("_hash", _SLICE)


def _choose_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Sample the sort keys and return sorted, JSON-encoded slice boundaries for hot groups."""
    spark = sort_keys.sparkSession
    total_rows = sort_keys.count()
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_KEY, _DEFAULT_MIN_HOT_ROWS))
    rows_per_task = max(total_rows / get_shuffle_partitions(spark), min_hot_rows)
    if total_rows <= rows_per_task:
        return []

    rows_per_slice = max(
        rows_per_task / _SLICES_PER_TASK,
        2 * total_rows / MAX_SLICE_BOUNDARIES,
        _SAMPLED_ROWS_PER_SLICE,
    )
    row_number = F.row_number().over(
        Window.partitionBy("place._group").orderBy("place")
    )
    boundaries = (
        sort_keys.sample(_SAMPLED_ROWS_PER_SLICE / rows_per_slice, seed=0)
        .withColumn("nth", row_number)
        .filter(col("nth") % _SAMPLED_ROWS_PER_SLICE == 0)
        .orderBy("place")
        .select(
            col("place._group").alias("group"),
            to_json("place", _LOSSLESS_JSON_OPTIONS).alias("place"),
        )
        .take(MAX_SLICE_BOUNDARIES)
    )
    slice_counts = Counter(boundary.group for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if slice_counts[boundary.group] * rows_per_slice >= rows_per_task
    ]


def _with_slice(
    df: DataFrame, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add a slice index: the number of boundaries at or below `sort_key`, or 0 if it is null.

    Uses a binary search with one projection per level, which Spark compiles. A higher-order
    function over all boundaries would be interpreted and cost more than the subsequent shuffle.
    """
    df = df.withColumns({"_place": sort_key, _SLICE: lit(0)})
    boundaries_type = ArrayType(df.schema["_place"].dataType)
    for power in reversed(range(len(boundaries).bit_length())):
        stride = 1 << power
        midpoints = lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]")
        in_upper_half = get(
            from_json(midpoints, boundaries_type, _LOSSLESS_JSON_OPTIONS), _SLICE
        ) <= col("_place")
        next_bit = when(in_upper_half, 1).otherwise(0)
        df = df.withColumn(_SLICE, 2 * col(_SLICE) + next_bit)
    return df.drop("_place")


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _compute_carries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, RunningAggregate],
    descending: bool,
) -> DataFrame:
    """Compute each slice's carry: the aggregates over all preceding slices in its group."""
    sort_key = struct(*order_by)
    slice_aggregates = df.groupBy("_hash", *keys, _SLICE).agg(
        *(step[name].of_whole_slice(sort_key, descending).alias(name) for name in step)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(_SLICE) if descending else asc(_SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_aggregates.select(
        *(col(name).alias(_carry_column_name(name)) for name in (*keys, _SLICE)),
        *(
            aggregate.accumulate(col(name))
            .over(preceding_window)
            .alias(_carry_column_name(name))
            for name, aggregate in step.items()
        ),
    )


def _apply_carries(
    df: DataFrame,
    carries: DataFrame,
    keys: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Combine each slice's running aggregates with the carry from its preceding slices."""
    join_condition = all_of(
        col(name).eqNullSafe(col(_carry_column_name(name))) for name in (*keys, _SLICE)
    )
    merged_columns = {
        name: step[name].continued(col(_carry_column_name(name)), col(name))
        for name in step
    }
    # Safe to broadcast: one row per hot slice, at most 2 * MAX_SLICE_BOUNDARIES at any table size.
    joined = df.join(broadcast(carries), join_condition, "left")
    return joined.withColumns(merged_columns).drop(*carries.columns)
