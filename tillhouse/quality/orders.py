"""Data quality checks for order totals and customer keys, and a pre-publish quality gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, when

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.conditions import any_of
from tillhouse.functions.times import end_of_time
from tillhouse.operators.frames import filter_not_null
from tillhouse.quality.suite import ACCEPTED_STATUS_CHECK, POSITIVE_AMOUNT_CHECK
from tillhouse.session import run_concurrently
from tillhouse.sources.load_table import LoadPartitionedTable
from tillhouse.sources.scratch import materialize

MAX_INVALID_PERCENT = 3


def find_total_mismatches(stg_orders: DataFrame) -> DataFrame:
    """Return orders whose total is not quantity times unit price, each with a `reason`.

    Missing values and quantities below 1 are also flagged. Ingestion does not recompute totals.
    """
    expected_amount = col("quantity") * col("unit_price")
    reason = (
        when(expected_amount.isNull() | col("total_amount").isNull(), "missing_value")
        .when(col("quantity") < 1, "bad_quantity")
        .when(col("total_amount") != expected_amount, "mismatch")
    )
    validated_df = stg_orders.select(
        "order_id",
        "order_date",
        "quantity",
        "unit_price",
        "total_amount",
        expected_amount.alias("expected_amount"),
        reason.alias("reason"),
    )
    return filter_not_null(validated_df, "reason")


def count_unknown_customer_orders(
    stg_orders: DataFrame, stg_customers: DataFrame
) -> DataFrame:
    """Count the orders that resolve to the unknown customer key, by date and `reason`.

    A customer's SCD2 versions are contiguous from their first timestamped snapshot onward, so
    comparing against that timestamp avoids a join to the full dimension.
    """
    first_seen_df = stg_customers.groupBy("customer_id").agg(
        coalesce(F.min("updated_at"), end_of_time()).alias("known_from")
    )
    order_ts = col("order_timestamp")
    known_from = col("known_from")
    reason = (
        when(col("customer_id").isNull(), "guest")
        .when(known_from.isNull(), "never_listed")
        .when(order_ts.isNull(), "undated_order")
        .when((order_ts < known_from) | (order_ts >= end_of_time()), "outside_history")
    )
    joined_df = stg_orders.join(materialize(first_seen_df), "customer_id", "left")
    return (
        filter_not_null(joined_df.withColumn("reason", reason), "reason")
        .groupBy("order_date", "reason")
        .agg(
            count("*").alias("order_rows"),
            count_distinct("customer_id").alias("customers"),
            sum_or_zero("total_amount").alias("gmv"),
        )
    )


def is_invalid_order() -> Column:
    """Return a predicate for staged orders that are invalid for reporting; treat null as false."""
    null_checks = [col("customer_id").isNull(), col("order_date").isNull()]
    return any_of(
        [*null_checks, POSITIVE_AMOUNT_CHECK.condition, ACCEPTED_STATUS_CHECK.condition]
    )


def publish_checked_loads(
    stg_orders: DataFrame, root: str, max_invalid_percent: float = MAX_INVALID_PERCENT
) -> DataFrame:
    """Write each load in full to `root`/published, or to `root`/held if too many rows are invalid.

    Each load is validated independently, before any of its rows are written. Returns each load's
    publish decision and the number of rows now visible to readers. A corrected load is removed
    from the held table; a failing redelivery does not overwrite previously published data.
    """
    spark = stg_orders.sparkSession
    stg_orders = materialize(stg_orders)
    within_threshold = (
        col("faulty_rows") * 100 <= col("row_count") * max_invalid_percent
    )
    load_stats_df = (
        stg_orders.groupBy("load_date")
        .agg(
            count("*").alias("row_count"),
            count_if(is_invalid_order()).alias("faulty_rows"),
        )
        .withColumn("published", within_threshold)
    )
    passed_by_date = dict(load_stats_df.select("load_date", "published").collect())
    passing_dates = [
        load_date for load_date, passed in passed_by_date.items() if passed
    ]
    is_passing = col("load_date").isin(passing_dates)

    published_table = LoadPartitionedTable(
        spark, f"{root}/published", stg_orders.schema
    )
    held_table = LoadPartitionedTable(spark, f"{root}/held", stg_orders.schema)
    run_concurrently(
        spark,
        lambda: published_table.replace_loads(
            stg_orders.filter(is_passing), passing_dates
        ),
        lambda: held_table.replace_loads(
            stg_orders.filter(~is_passing), passed_by_date
        ),
    )
    published_counts_df = (
        published_table.read(passed_by_date).groupBy("load_date").count()
    )
    report_df = load_stats_df.join(published_counts_df, "load_date", "left").fillna(
        {"count": 0}
    )
    return report_df.withColumnRenamed("count", "published_rows")
