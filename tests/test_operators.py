"""Tests that compare the skew-resistant operators with plain Python reference implementations."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.comparison import assert_same_rows
from tests.rows import march_timestamp, make_df, march_date, values
from tillhouse.dates import DateRange
from tillhouse.operators import history
from tillhouse.operators.asof import asof_join
from tillhouse.operators.calendar import fill_calendar, with_date_lookups
from tillhouse.operators.dedup import ascending, first_per_key
from tillhouse.operators.ordered import (
    last_non_null,
    previous_non_null,
    running_row_number,
    running_total,
    with_running_aggregates,
)
from tillhouse.operators.ranks import with_quantile_scores
from tillhouse.session import default_settings

VERSION_SCHEMA = "key string, valid_from timestamp_ntz, tier string"


def skewed_events(seed: int, count: int) -> list[tuple]:
    """Generate (key, time, id, value) rows with a hot key, a null key and many tied timestamps."""
    rng = Random(seed)
    keys = ["hot", "hot", "hot", None, "", "a", "b", "c"]
    times = [
        None,
        *(
            march_timestamp(8) + timedelta(minutes=17 * step, microseconds=1)
            for step in range(12)
        ),
    ]
    amounts = [None, None, 1, 2, 5]
    return [
        (rng.choice(keys), rng.choice(times), f'é"{number}', rng.choice(amounts))
        for number in range(count)
    ]


def test_dedup_is_deterministic_across_partition_counts(spark):
    duplicate_rows = [
        ("a", "z"),
        ("a", None),
        ("a", "B"),
        (None, "y"),
        (None, "x"),
        ("A", None),
    ] * 3
    for num_partitions in (1, 5):
        df = make_df(spark, "key string, value string", duplicate_rows).repartition(
            num_partitions
        )
        deduplicated_df = first_per_key(df, ["key"], ascending(["value"]))
        assert values(deduplicated_df, "key", "value") == [
            ("A", None),
            ("a", "B"),
            (None, "x"),
        ]


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_sequential_scan_per_group(
    spark, tiny_slices, descending
):
    events = skewed_events(1, 600)
    value = col("value")
    result_df = with_running_aggregates(
        make_df(spark, "key string, time timestamp_ntz, id string, value int", events),
        ["key"],
        ["time", "id"],
        {
            "number": running_row_number(),
            "total": running_total(value),
            "before": previous_non_null(value),
        },
        {"last_valued": last_non_null(when(value.isNotNull(), col("number")))},
        descending=descending,
    )

    expected, groups = [], defaultdict(list)
    sorted_events = sorted(
        events, key=lambda row: (row[1] or datetime.min, row[2]), reverse=descending
    )
    for event in sorted_events:
        group_values = groups[event[0]]
        previous_value = next(filter(None, reversed(group_values)), None)
        group_values.append(event[3])
        non_null_positions = [
            position for position, amount in enumerate(group_values, start=1) if amount
        ]
        total = sum(filter(None, group_values)) or None
        expected.append(
            (
                *event,
                len(group_values),
                total,
                previous_value,
                max(non_null_positions, default=None),
            )
        )
    assert_same_rows(result_df.collect(), expected)


def test_hot_key_with_tied_timestamps_is_split_across_partitions(spark, tiny_slices):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    df = spark.range(40_000).withColumns({"key": key, "time": lit(0)})
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_running_aggregates(
            df, ["key"], ["time", "id"], {"number": running_row_number()}
        )
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("number"))
            .collect()
        )
    assert max(row_number for _, _, row_number in partition_stats) == 20_000
    assert max(row_count for _, row_count, _ in partition_stats) < 10_000


@pytest.mark.parametrize("within", [None, timedelta(minutes=17)])
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_the_nearest_row(spark, tiny_slices, forward, within):
    left = [event[:3] for event in skewed_events(2, 300)]
    right = [event[:3] for event in skewed_events(3, 40)]
    joined_df = asof_join(
        make_df(spark, "key string, time timestamp_ntz, id string", left),
        make_df(spark, "key string, mark_time timestamp_ntz, mark_id string", right),
        ["key"],
        left_time="time",
        right_time="mark_time",
        left_id="id",
        right_id="mark_id",
        forward=forward,
        within=within,
    )

    def find_nearest_match(key, time):
        candidates = [
            row[1:]
            for row in right
            if None not in (key, time, row[1]) and row[0] == key
        ]
        distances = {
            row: row[0] - time if forward else time - row[0] for row in candidates
        }
        matches = [
            row
            for row, gap in distances.items()
            if timedelta(0) <= gap <= (within or gap)
        ]
        return (min if forward else max)(matches, default=(None, None))

    assert_same_rows(
        joined_df.collect(), [(*row, *find_nearest_match(*row[:2])) for row in left]
    )


@pytest.mark.parametrize(
    "calendar",
    [
        None,
        DateRange(march_date(1), march_date(31)),
        DateRange(march_date(9), march_date(20)),
    ],
    ids=["none", "whole", "partial"],
)
def test_point_in_time_join_is_exact_with_any_calendar(spark, calendar):
    rng = Random(4)
    times = [
        None,
        datetime(1900, 1, 1),
        *(march_timestamp(day) for day in range(1, 32)),
    ]
    versions = [
        (key, time, f"{key} {time}") for key in "ab" for time in rng.sample(times, 6)
    ]
    facts = [(key, time) for key in ("a", "a", "b", "unknown", None) for time in times]
    joined_df = history.point_in_time_join(
        make_df(spark, "key string, time timestamp_ntz", facts),
        history.with_validity(make_df(spark, VERSION_SCHEMA, versions), "key"),
        "key",
        at="time",
        columns=["tier"],
        calendar=calendar,
    )

    def get_tier_as_of(key, time):
        candidates = [
            row
            for row in versions
            if row[0] == key and time and row[1] and row[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    assert_same_rows(
        joined_df.collect(), [(*fact, get_tier_as_of(*fact)) for fact in facts]
    )


def test_collapses_unchanged_snapshots_with_null_safe_comparison(spark):
    tiers = [None, None, "Elite", "Elite", "Elite", None]
    snapshots = [
        ("a", march_timestamp(day), tier) for day, tier in enumerate(tiers, start=1)
    ]
    df = make_df(spark, VERSION_SCHEMA, [*snapshots, ("a", None, "Undated")])
    changes_df = history.collapse_unchanged(df, "key", ["tier"])
    assert values(
        changes_df, "valid_from", "valid_to", "tier", "snapshots", "is_current"
    ) == [
        (march_timestamp(1), march_timestamp(3), None, 2, False),
        (march_timestamp(3), march_timestamp(6), "Elite", 3, False),
        (march_timestamp(6), datetime(9999, 12, 31, 23, 59, 59), None, 1, True),
    ]


def test_missing_days_are_filled_with_zero_for_every_series(spark):
    rows = [("a", march_date(2), 5), ("a", march_date(4), 7), (None, march_date(1), 1)]
    daily_df = make_df(spark, "key string, day date, sold int", rows)
    filled_df = fill_calendar(
        daily_df, ["key"], "day", DateRange(march_date(1), march_date(5))
    )
    series = {"a": [0, 5, 0, 7, 0], None: [1, 0, 0, 0, 0]}
    assert values(filled_df, "key", "day", "sold") == [
        (key, march_date(day), sold)
        for key in series
        for day, sold in enumerate(series[key], start=1)
    ]


def test_date_lookups_support_null_keys(spark):
    dates_df = make_df(spark, "day date", [[march_date(1)], [march_date(2)], [None]])
    result_df = with_date_lookups(dates_df, "day", files={march_date(1): 4, None: 7})
    assert values(result_df, "day", "files") == [
        (march_date(1), 4),
        (march_date(2), None),
        (None, 7),
    ]


def test_quantile_scores_count_strictly_lower_values(spark, tiny_slices):
    rng = Random(5)
    samples = [1 if rng.random() < 1 / 3 else rng.randrange(400) for _ in range(500)]
    df = make_df(spark, "merit int", [[value] for value in samples])
    scored_df = with_quantile_scores(df, {"score": col("merit")}, levels=5)
    expected = [
        (value, 1 + 5 * sum(other < value for other in samples) // 500)
        for value in samples
    ]
    assert_same_rows(scored_df.collect(), expected)
