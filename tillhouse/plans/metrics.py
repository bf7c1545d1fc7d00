"""The daily metrics mart. GMV is gross order value and includes all orders regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc_nulls_first,
    lag,
    unix_date,
    when,
)

from tillhouse.functions.money import MONEY_SUM, growth_pct, mean_money
from tillhouse.plans.staging import COMPLETED, has_status

TREND_COLUMNS = (
    "rolling_7d_gmv",
    "cumulative_gmv",
    "prev_day_gmv",
    "dod_growth_rate_pct",
)


def daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate staged orders or order facts into metrics that depend on a single order date."""
    completed_amount = when(has_status(COMPLETED), col("total_amount")).otherwise(0)
    return orders.groupBy("order_date").agg(
        count_distinct("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("active_customers"),
        F.sum("total_amount").alias("daily_gmv"),
        mean_money("total_amount").alias("average_order_value"),
        count_if("is_high_value_order").alias("high_value_orders_count"),
        F.sum(completed_amount).cast(MONEY_SUM).alias("completed_revenue"),
    )


def with_trends(totals: DataFrame, calendar_week: bool = False) -> DataFrame:
    """Add rolling, cumulative and day-over-day GMV metrics.

    Windows cover only dates that have orders, with the null date last. With `calendar_week`, the
    rolling sum spans seven calendar days instead of seven rows. The unpartitioned window is safe
    because the input has one row per date.
    """
    date_window = Window.orderBy(unix_date("order_date").asc_nulls_last())
    rolling_window = (
        date_window.rangeBetween(-6, 0)
        if calendar_week
        else date_window.rowsBetween(-6, 0)
    )
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    gmv = col("daily_gmv")
    return totals.withColumns(
        {
            "rolling_7d_gmv": F.sum(gmv).over(rolling_window).cast(MONEY_SUM),
            "cumulative_gmv": F.sum(gmv).over(cumulative_window).cast(MONEY_SUM),
            "prev_day_gmv": lag(gmv).over(date_window),
        }
    ).withColumn("dod_growth_rate_pct", growth_pct(gmv, col("prev_day_gmv")))


def sort_by_date_desc(metrics: DataFrame) -> DataFrame:
    return metrics.orderBy(desc_nulls_first("order_date"))


def fct_daily_metrics(orders: DataFrame) -> DataFrame:
    """Build daily order, customer and GMV metrics with trends, sorted by date descending."""
    return sort_by_date_desc(with_trends(daily_totals(orders)))
