"""Approximate aggregations with mergeable sketches: a single scan, shuffling only the sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
    unix_date,
    xxhash64,
)

from tillhouse.datasets import CLICKSTREAM, ORDERS, Dataset
from tillhouse.functions.times import date_of, month_of, parse_time
from tillhouse.operators.frames import filter_not_null

# 2^14 registers: about 8 kB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def _daily_customer_sketches(
    raw_df: DataFrame, dataset: Dataset, *group_columns: str
) -> DataFrame:
    """Build an HLL sketch of distinct customers per day and `group_columns`."""
    day = date_of(parse_time(dataset.time_column)).alias("day")
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_PRECISION).alias("customers")
    return filter_not_null(
        filter_not_null(raw_df, "customer_id").groupBy(*group_columns, day).agg(sketch),
        "day",
    )


def active_customers(raw_clickstream: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Estimate the distinct customers who browse or order per day, week and month."""
    daily_sketches = _daily_customer_sketches(raw_clickstream, CLICKSTREAM).union(
        _daily_customer_sketches(raw_orders, ORDERS)
    )
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": month_of("day"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        daily_sketches.select(
            explode(periods).alias("grain", "period_start"), "customers"
        )
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"))
    )


def build_reach_sketches(raw_clickstream: DataFrame) -> DataFrame:
    """Build a customer sketch per referral source and date, small enough to retain indefinitely."""
    sketches = _daily_customer_sketches(raw_clickstream, CLICKSTREAM, "referral_source")
    return sketches.withColumnRenamed("day", "event_date")


def rolling_reach(
    sketches: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Estimate distinct customers per referral source over rolling windows ending on each date."""
    window = Window.partitionBy("referral_source").orderBy(unix_date("event_date"))

    def estimate_reach(days: int) -> Column:
        merged = hll_union_agg("customers").over(window.rangeBetween(1 - days, 0))
        return hll_sketch_estimate(merged).alias(f"customers_{days}d")

    return sketches.select(
        "referral_source", "event_date", *map(estimate_reach, window_days)
    )


def order_value_quantiles(
    stg_orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order amount percentiles per month and category, with at most 0.01% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("total_amount", fractions, _QUANTILE_ACCURACY)
    return (
        filter_not_null(stg_orders, "total_amount")
        .groupBy(month_of("order_date").alias("order_month"), "product_category")
        .agg(
            count("*").alias("order_rows"),
            *(
                quantiles[index].alias(f"p{rank}")
                for index, rank in enumerate(percentiles)
            ),
        )
    )


def frequent_pages(raw_clickstream: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every URL with at least `min_share` of all views, and none with less than half that.

    The frequent-items sketch's count error is below 4 * views / capacity. The capacity limits
    this to a fifth of `min_share`, and the threshold is set halfway between the two bounds.
    Sketches are merged in two stages so that no task receives one from every input partition.
    """
    capacity = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        filter_not_null(raw_clickstream, "url")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(url, {capacity})").alias("sketch"),
            count("*").alias("views"),
        )
    )
    top_urls = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
    )
    # Group by a constant so empty tasks emit no partial result; Spark cannot combine zero sketches.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_urls.alias("top"), F.sum("views").alias("total_views"))
        .select(inline("top").alias("url", "estimated_views"), "total_views")
        .filter(col("estimated_views") >= col("total_views") * min_share * 0.75)
    )
