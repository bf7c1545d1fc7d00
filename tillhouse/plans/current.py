"""Deduplicate orders, page views, customers and products across loads.

Silver keeps one row per record and load. Order counts and visitor analyses need a single row per
record across all loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, desc_nulls_last, row_number

from tillhouse.datasets import CLICKSTREAM
from tillhouse.functions.keys import sort_hash
from tillhouse.operators.dedup import (
    ascending,
    first_per_key,
    split_possible_duplicates,
)
from tillhouse.operators.frames import filter_not_null, group_within_partitions
from tillhouse.plans import silver, staging

PRODUCT_ATTRIBUTES = ("name", "category", "base_price")


def _load_date_range() -> list[Column]:
    return [
        col("load_date").alias("first_load_date"),
        col("load_date").alias("last_load_date"),
    ]


def _first_with_load_date_range(
    versions: DataFrame, key: str, order_by: list[Column]
) -> DataFrame:
    """Return the first row per key by `order_by`, with the key's earliest and latest load dates.

    Keys are unique within a cleaned load, so the number of loads bounds the window size.
    """
    window = Window.partitionBy("_hash", key).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = versions.withColumn("_hash", sort_hash(key)).select(
        *versions.drop("first_load_date", "last_load_date").columns,
        F.min("first_load_date").over(full_window).alias("first_load_date"),
        F.max("last_load_date").over(full_window).alias("last_load_date"),
        row_number().over(window).alias("_position"),
    )
    return ranked.filter(col("_position") == 1).drop("_position")


def order_offers(cleaned_orders: DataFrame) -> DataFrame:
    """Return each load's version of each valid order, with amounts in cents."""
    return cleaned_orders.select(
        "order_id",
        "customer_id",
        "product_id",
        *staging.normalized_order_columns(),
        "order_timestamp",
        "order_date",
        *_load_date_range(),
    )


def newest_offers(versions: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return each order's most recently loaded version. The output can be reused as input."""
    return _first_with_load_date_range(
        versions, "order_id", [desc("last_load_date"), *tie_breakers]
    )


def latest_orders(cleaned_orders: DataFrame) -> DataFrame:
    """Return the latest version of each valid order."""
    return newest_offers(order_offers(cleaned_orders))


def deduplicate_page_views(
    page_views: DataFrame, use_bloom_filter: bool = False
) -> DataFrame:
    """Deduplicate page views by `event_id`, keeping the row from the earliest load.

    The same shuffle removes duplicates within a load, so the input need not be deduplicated.
    Derived columns are dropped before the shuffle and recomputed after it. With
    `use_bloom_filter`, only possible duplicates are shuffled; see `split_possible_duplicates`.
    """
    raw_views = filter_not_null(page_views, "event_id").select(
        *CLICKSTREAM.raw_schema.names
    )
    if use_bloom_filter:
        unique_views, possible_duplicates = split_possible_duplicates(
            raw_views, ["event_id"]
        )
        deduplicated = deduplicate_page_views(possible_duplicates).hint(
            "rebalance", "event_date"
        )
        return silver.with_page_attributes(unique_views).unionByName(deduplicated)
    order_by = [asc("load_date"), *silver.dedup_order(CLICKSTREAM)]
    return silver.with_page_attributes(first_per_key(raw_views, ["event_id"], order_by))


def customer_profiles_by_load(history: DataFrame) -> DataFrame:
    """Return the staged profile for each customer and load.

    `profile_load_date` is kept through deduplication to break ties with later versions.
    """
    staged = staging.stg_customers(history, keep=["load_date"])
    return staged.select("*", *_load_date_range()).withColumnRenamed(
        "load_date", "profile_load_date"
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each customer's latest profile by `updated_at`, even if older rows arrive later."""
    order_by = [
        desc_nulls_last("updated_at"),
        desc("profile_load_date"),
        *ascending(staging.CUSTOMER_ATTRIBUTES),
    ]
    return _first_with_load_date_range(
        group_within_partitions(profiles, "customer_id"), "customer_id", order_by
    )


def deduplicate_products(catalog: DataFrame) -> DataFrame:
    """Return one catalog row per non-null `product_id`."""
    valid_products = filter_not_null(catalog, "product_id")
    return first_per_key(valid_products, ["product_id"], ascending(PRODUCT_ATTRIBUTES))
