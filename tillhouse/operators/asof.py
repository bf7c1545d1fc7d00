"""As-of join: match each row to the nearest preceding or following row in time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.functions.times import interval
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.operators.ordered import last_non_null, with_running_aggregates


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str | None = None,
    forward: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    With `forward`, match the earliest right row at or after that timestamp. `within` is the maximum
    time difference, inclusive. Ties are broken by the largest `right_id`, or the smallest with
    `forward`. Every left row is returned exactly once; null keys and timestamps never match.

    A range join would pair each left row with every right row for its key. Instead, both sides are
    unioned into one timeline and the right rows are forward-filled, so the work is linear. Hot keys
    are split by timestamp, then by id. Omit `right_id` only if the right rows are distinct. Both
    inputs are read more than once; see `with_running_aggregates`.
    """
    right_cols = [name for name in right.columns if name not in join_keys]
    # On equal timestamps, right rows must sort before left rows in either scan direction.
    left_events = left.withColumns(
        {"_time": col(left_time), "_side": lit(0), "_id": col(left_id).cast("string")}
    )
    right_events = filter_not_null(right, *join_keys, right_time).select(
        *join_keys,
        col(right_time).alias("_time"),
        lit(1 if forward else -1).alias("_side"),
        (col(right_id) if right_id else lit(None)).cast("string").alias("_id"),
        struct(*right_cols).alias("_mark"),
    )
    timeline = with_running_aggregates(
        union_all([left_events, right_events]),
        join_keys,
        ["_time", "_side", "_id"],
        {"_nearest": last_non_null(col("_mark"))},
        descending=forward,
    )

    is_match = col(left_time).isNotNull()
    if within is not None:
        is_match = F.abs(col("_nearest")[right_time] - col(left_time)) <= interval(
            within
        )
    return timeline.filter(col("_side") == 0).select(
        *left.columns,
        *(when(is_match, col("_nearest")[name]).alias(name) for name in right_cols),
    )
