"""Individual transformation steps, run against the lake or extract in `source`.

Use these to debug a mart: each returns the output of a single step, or computes one metric
without the cost of the others. They call the same code as the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.datasets import CLICKSTREAM, DAILY_DATASETS, ORDERS, Dataset
from tillhouse.functions.pages import page_type
from tillhouse.operators import history
from tillhouse.operators.frames import prepend_labels, to_client_types, union_all
from tillhouse.plans import metrics, silver, star
from tillhouse.plans.shop import Source, open_shop
from tillhouse.plans.staging import STAGING_MODELS


def deduplicated_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders deduplicated within each load, before validation."""
    return silver.deduplicate_within_load(open_shop(spark, source).raw(ORDERS), ORDERS)


def valid_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated orders that have an ID and a positive amount."""
    return silver.valid_orders(open_shop(spark, source).raw(ORDERS))


def orders_with_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid orders enriched with the catalog's name, category and list price."""
    shop = open_shop(spark, source)
    return silver.with_product(silver.valid_orders(shop.raw(ORDERS)), shop.catalog())


def high_value_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each valid order's unrounded amount and high-value flag."""
    raw_df = open_shop(spark, source).raw(ORDERS, through="order_id")
    flagged_df = silver.with_high_value_flag(silver.valid_orders(raw_df))
    return flagged_df.select(
        "load_date", "order_id", "total_amount", "is_high_value_order"
    )


def page_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct URL with its raw row count and page type."""
    raw_df = open_shop(spark, source).raw(CLICKSTREAM)
    url_counts = raw_df.groupBy("url").agg(count("*").alias("row_count"))
    return url_counts.withColumn("page_type", page_type("url"))


def staged_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key and load date of every staged row. Staging drops null keys."""
    shop = open_shop(spark, source)

    def select_keys(dataset: Dataset) -> DataFrame:
        silver_df = shop.silver(dataset, through=dataset.key)
        staged_df = STAGING_MODELS[dataset](silver_df, keep=["load_date"])
        keys_df = staged_df.select("load_date", col(dataset.key).alias("key_value"))
        return prepend_labels(keys_df, dataset=dataset.name)

    return union_all(map(select_keys, DAILY_DATASETS))


def renamed_page_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each page view's URL and device under their staging column names."""
    staged_df = open_shop(spark, source).stg_clickstream(through="device")
    return staged_df.select("event_id", "page_url", "device_type")


def customer_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return one staged row per customer and snapshot timestamp."""
    return star.get_customer_snapshots(open_shop(spark, source).stg_customers())


def next_snapshot_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the timestamps of each customer snapshot and that customer's next snapshot."""
    next_updated_at = history.next_valid_from("customer_id").alias("next_updated_at")
    staged_df = open_shop(spark, source).stg_customers(through="customer_id")
    return star.get_customer_snapshots(staged_df).select(
        "customer_id", "valid_from", next_updated_at
    )


def customers_at_order_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged order with its customer's tier and city as of the order timestamp."""
    shop = open_shop(spark, source)
    return history.point_in_time_join(
        shop.stg_orders(through="customer_id").select(
            "order_id", "customer_id", "order_timestamp"
        ),
        shop.dim_customers(),
        "customer_id",
        at="order_timestamp",
        columns=star.TRACKED_ATTRIBUTES,
        calendar=shop.customer_calendar,
    )


def sold_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct products and prices on staged orders."""
    staged_df = open_shop(spark, source).stg_orders(through="unit_price")
    return to_client_types(star.get_sold_products(staged_df))


def daily_gmv(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross merchandise value (GMV) per date."""
    return _select_daily_metrics(spark, source, "daily_gmv")


def daily_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact distinct counts of orders and customers per date."""
    return _select_daily_metrics(
        spark, source, "total_orders", "active_customers", through="customer_id"
    )


def daily_average_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average order value per date, rounded to cents."""
    return _select_daily_metrics(spark, source, "average_order_value")


def daily_high_value_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of high-value orders per date."""
    return _select_daily_metrics(spark, source, "high_value_orders_count")


def daily_completed_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue from completed orders per date."""
    return _select_daily_metrics(spark, source, "completed_revenue", through="status")


def rolling_gmv(spark: SparkSession, source: Source) -> DataFrame:
    """Return rolling GMV over the last seven dates that have orders."""
    return _select_daily_metrics(spark, source, "rolling_7d_gmv")


def cumulative_gmv(spark: SparkSession, source: Source) -> DataFrame:
    """Return cumulative GMV since the first order."""
    return _select_daily_metrics(spark, source, "cumulative_gmv")


def previous_gmv(spark: SparkSession, source: Source) -> DataFrame:
    """Return GMV for the previous date that has orders."""
    return _select_daily_metrics(spark, source, "prev_day_gmv")


def gmv_growth_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage change in GMV from the previous date."""
    return _select_daily_metrics(spark, source, "dod_growth_rate_pct")


def _select_daily_metrics(
    spark: SparkSession, source: Source, *metric_cols: str, through: str = "order_id"
) -> DataFrame:
    """Select the given daily metrics; Spark prunes the unused aggregates and windows."""
    daily_df = metrics.with_trends(
        metrics.daily_totals(open_shop(spark, source).stg_orders(through))
    )
    return to_client_types(daily_df.select("order_date", *metric_cols))
