"""Star schema: customer and product dimensions, and the fact tables that reference them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, when

from tillhouse.dates import DateRange
from tillhouse.functions.keys import key_or_unknown, surrogate_key, version_key
from tillhouse.operators import history
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.current import deduplicate_products
from tillhouse.plans.staging import CUSTOMER_ATTRIBUTES

TRACKED_ATTRIBUTES = ("customer_tier", "city")


def get_customer_snapshots(stg_customers: DataFrame) -> DataFrame:
    """Return one row per customer and `updated_at`, which is renamed to `valid_from`."""
    snapshots = stg_customers.withColumnRenamed("updated_at", "valid_from")
    return history.deduplicate_snapshots(snapshots, "customer_id", CUSTOMER_ATTRIBUTES)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one version per snapshot timestamp.

    A snapshot with a null timestamp cannot be ordered in the history: it becomes a second current
    row that never matches a fact.
    """
    return _with_surrogate_key(
        history.with_validity(get_customer_snapshots(stg_customers), "customer_id")
    )


def dim_customers_by_week(stg_customers: DataFrame) -> DataFrame:
    """Build `dim_customers` for date-partitioned storage; see `history.versions_by_week`."""
    snapshots = stg_customers.withColumnRenamed("updated_at", "valid_from")
    return _with_surrogate_key(
        history.versions_by_week(snapshots, "customer_id", CUSTOMER_ATTRIBUTES)
    )


def _with_surrogate_key(versions: DataFrame) -> DataFrame:
    return versions.select(
        version_key("customer_id", "valid_from").alias("customer_sk"), "*"
    )


def versions_to_snapshots(dimension: DataFrame) -> DataFrame:
    """Convert dimension versions back to staged snapshots, to combine with newer rows."""
    return dimension.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, col("valid_from").alias("updated_at")
    )


def dim_customers_changes(
    dimension: DataFrame, tracked_attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Collapse consecutive versions whose tracked attributes are unchanged."""
    return history.collapse_unchanged(dimension, "customer_id", tracked_attributes)


def get_sold_products(stg_orders: DataFrame) -> DataFrame:
    """Return the distinct products and prices that appear on orders."""
    price = col("unit_price").alias("current_unit_price")
    return stg_orders.select(
        "product_id", "product_name", "product_category", price
    ).distinct()


def dim_products(stg_orders: DataFrame) -> DataFrame:
    """Build the product dimension from orders. A product has one row per price, sharing a key."""
    return get_sold_products(stg_orders).select(
        surrogate_key("product_id").alias("product_sk"), "*"
    )


def dim_products_current(latest_orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per catalog or sold product with its latest price; joins cannot fan out."""
    has_price_and_time = (
        col("unit_price").isNotNull() & col("order_timestamp").isNotNull()
    )
    sales = filter_not_null(latest_orders, "product_id").select(
        "product_id",
        "order_id",
        when(has_price_and_time, col("unit_price")).alias("current_unit_price"),
        when(has_price_and_time, col("order_timestamp")).alias("priced_at"),
    )
    latest_sales = first_per_key(
        sales, ["product_id"], [desc_nulls_last("priced_at"), desc("order_id")]
    )
    products = deduplicate_products(catalog).withColumn("listed", lit(True))
    return products.join(latest_sales, "product_id", "full").select(
        "product_id",
        surrogate_key("product_id").alias("product_sk"),
        col("listed").isNotNull().alias("in_catalog"),
        col("name").alias("product_name"),
        col("category").alias("product_category"),
        "base_price",
        "current_unit_price",
        "priced_at",
    )


def with_customer_as_of(
    facts: DataFrame,
    time_col: str,
    dimension: DataFrame,
    calendar: DateRange | None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add `customer_sk` and `attributes` from the customer version valid at each fact's `time_col`.

    `calendar` spans the customer loads; see `history.point_in_time_join`. The surrogate key is
    derived from the matched `valid_from`, which is far cheaper to shuffle than the key itself.
    """
    columns = ["valid_from", *attributes]
    joined_df = history.point_in_time_join(
        facts, dimension, "customer_id", at=time_col, columns=columns, calendar=calendar
    )
    customer_sk = when(
        col("valid_from").isNotNull(), version_key("customer_id", "valid_from")
    )
    return joined_df.withColumn("customer_sk", key_or_unknown(customer_sk)).drop(
        "valid_from"
    )


def fact_orders(
    stg_orders: DataFrame,
    dimension: DataFrame,
    calendar: DateRange | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per staged order, with product and point-in-time customer keys."""
    return with_customer_as_of(
        stg_orders, "order_timestamp", dimension, calendar
    ).select(
        "order_id",
        "customer_id",
        "customer_sk",
        "product_id",
        surrogate_key("product_id").alias("product_sk"),
        "quantity",
        "unit_price",
        "total_amount",
        "status",
        "is_high_value_order",
        "order_timestamp",
        "order_date",
        *keep,
    )


def fact_page_views(
    stg_clickstream: DataFrame, dimension: DataFrame, calendar: DateRange | None
) -> DataFrame:
    """Build one fact row per staged page view, with point-in-time customer key, tier and city."""
    time_col = "event_timestamp"
    return with_customer_as_of(
        stg_clickstream, time_col, dimension, calendar, TRACKED_ATTRIBUTES
    ).select(
        "event_id",
        "session_id",
        "customer_id",
        "customer_sk",
        *TRACKED_ATTRIBUTES,
        "page_type",
        time_col,
        "event_date",
    )
