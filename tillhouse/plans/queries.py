"""Staging models and marts, each built independently from the lake or extract in `source`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import to_client_types
from tillhouse.plans import metrics, star
from tillhouse.plans.shop import Source, open_shop
from tillhouse.sources.lake import Lake, publish_view


def stg_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Publish a view of cleaned orders with amounts in cents and a normalised status."""
    return to_client_types(
        publish_view("stg_orders", open_shop(spark, source).stg_orders())
    )


def stg_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Publish a view of customer history with standardised names, email, tier and city."""
    return publish_view("stg_customers", open_shop(spark, source).stg_customers())


def stg_clickstream(spark: SparkSession, source: Source) -> DataFrame:
    """Publish a view of cleaned page views with the warehouse's column names and widths."""
    return publish_view("stg_clickstream", open_shop(spark, source).stg_clickstream())


def dim_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the SCD Type 2 customer dimension table, with one version per snapshot time."""
    return _publish_to_temp_lake(
        "dim_customers", open_shop(spark, source).dim_customers()
    )


def dim_customers_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer dimension with a new version only when tier or city changes."""
    return to_client_types(
        star.dim_customers_changes(open_shop(spark, source).dim_customers())
    )


def dim_products(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the product dimension table, with every product and price combination sold."""
    orders = open_shop(spark, source).stg_orders(through="unit_price")
    return _publish_to_temp_lake("dim_products", star.dim_products(orders))


def dim_products_current(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per product, including unsold products, with its latest order price."""
    shop = open_shop(spark, source)
    latest_orders = shop.latest_orders(through="unit_price")
    return to_client_types(star.dim_products_current(latest_orders, shop.catalog()))


def fact_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the order fact table, joined to the customer version valid at order time."""
    return _publish_to_temp_lake(
        "fact_orders", open_shop(spark, source).fact_orders(), "order_date"
    )


def fact_page_views(spark: SparkSession, source: Source) -> DataFrame:
    """Return page views joined to the customer version valid at event time."""
    shop = open_shop(spark, source)
    page_views = shop.stg_clickstream(through="url")
    return star.fact_page_views(
        page_views, shop.dim_customers(), shop.customer_calendar
    )


def fct_daily_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the daily metrics table and return it sorted by date descending."""
    daily_metrics = metrics.fct_daily_metrics(open_shop(spark, source).stg_orders())
    return metrics.sort_by_date_desc(
        _publish_to_temp_lake("fct_daily_metrics", daily_metrics)
    )


def _publish_to_temp_lake(
    name: str, rows: DataFrame, date_column: str | None = None
) -> DataFrame:
    return to_client_types(
        Lake.temporary(rows.sparkSession).publish_table(name, rows, date_column)
    )
