"""Revenue analytics: late-data restatements, the revenue bridge and cohort lifetime value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    first,
    lit,
    months_between,
    nullifzero,
    when,
)

from tillhouse.dates import date_span
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import MONEY_SUM, ratio
from tillhouse.functions.times import month_of
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.plans.staging import COMPLETED, has_status
from tillhouse.sources.scratch import materialize


def restatements(stg_orders: DataFrame) -> DataFrame:
    """Return each date's GMV as reported in the daily metrics after each load that changed it.

    `stg_orders` must include `load_date`. Each window partition has one row per load.
    """
    date_window = Window.partitionBy("order_date")
    reported_gmv = F.sum("added_gmv").over(date_window.orderBy("load_date"))
    final_gmv = F.sum("added_gmv").over(date_window)
    return (
        filter_not_null(stg_orders, "order_date")
        .groupBy("order_date", "load_date")
        .agg(
            count("*").alias("added_rows"),
            sum_or_zero("total_amount").alias("added_gmv"),
        )
        .withColumns(
            {
                "reported_gmv": reported_gmv,
                "share_of_final": ratio(reported_gmv, final_gmv),
            }
        )
    )


def bridge(stg_orders: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month GMV change into four effects.

    A product sold in only one of the two months is new or lost. For other products, the volume
    effect is the change in units at the previous month's mean price, and the price effect is the
    remainder. The four effects sum exactly to the total change. Only orders with a non-null
    amount and a positive quantity are included.
    """
    group_keys = ["order_month", "product_category", "product_id"]
    monthly_sales = materialize(
        filter_not_null(stg_orders, "order_date", "total_amount")
        .filter(col("quantity") > 0)
        .withColumn("order_month", month_of("order_date"))
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("gmv"))
    )
    month_range = date_span(monthly_sales, "order_month")
    previous_month_sales = (
        monthly_sales.filter(
            col("order_month") < lit(month_range.last if month_range else None)
        )
        .withColumn("order_month", add_months("order_month", 1))
        .withColumnsRenamed({"units": "previous_units", "gmv": "previous_gmv"})
    )
    measures = ("units", "gmv", "previous_units", "previous_gmv")
    units, gmv, previous_units, previous_gmv = map(col, measures)
    gmv_at_previous_price = when(
        units > 0, _scale_amount(previous_gmv, units, previous_units)
    )
    bridge_cols = {
        "previous_gmv": previous_gmv,
        "volume_effect": gmv_at_previous_price - previous_gmv,
        "price_effect": gmv - gmv_at_previous_price,
        "new_products_effect": when(previous_units == 0, gmv),
        "lost_products_effect": when(units == 0, -previous_gmv),
        "gmv": gmv,
    }
    return (
        union_all([monthly_sales, previous_month_sales])
        .groupBy(*group_keys)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .withColumns(bridge_cols)
        .groupBy("order_month", "product_category")
        .agg(*(sum_or_zero(name).alias(name) for name in bridge_cols))
    )


def _scale_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Multiply an amount by a fraction, rounding once to cents; null if the denominator is 0."""
    doubled_cents = (amount * 200).cast("decimal(22,0)") * numerator
    cents = call_function(
        "div", doubled_cents + denominator, nullifzero(denominator * 2)
    )
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY_SUM)


def cohort_value(orders: DataFrame) -> DataFrame:
    """Compute cumulative revenue per buyer by month for each first-order-month cohort.

    Orders of any status count toward buyers, but only completed orders count toward revenue.
    Orders are pre-aggregated to one row per customer and month before applying window functions.
    """
    monthly_revenue = (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(sum_or_zero("total_amount", where=has_status(COMPLETED)).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("buyers").over(cohort_window)
    cumulative_revenue = F.sum("revenue").over(cohort_window)
    return (
        monthly_revenue.groupBy("cohort_month", months_since)
        .agg(count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "cohort_size": cohort_size,
                "cumulative_revenue": cumulative_revenue,
                "value_per_buyer": ratio(cumulative_revenue, cohort_size),
            }
        )
    )
