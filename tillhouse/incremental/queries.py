"""Run the incremental jobs on the extract in `folder`.

Each query builds its tables from all earlier loads, applies the latest load, and reads them back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, DAILY_DATASETS, ORDERS, PRODUCTS
from tillhouse.dates import latest_load_date
from tillhouse.functions.times import is_in_dates
from tillhouse.incremental import merges, refresh
from tillhouse.incremental.audit import compare_merged
from tillhouse.incremental.changes import (
    UNCHANGED,
    customer_change_feed,
    with_change_type,
)
from tillhouse.incremental.daily import merge_loads
from tillhouse.operators.frames import prepend_labels, to_client_types, union_all
from tillhouse.plans.shop import Shop
from tillhouse.sources.extracts import Extract
from tillhouse.sources.lake import Lake
from tillhouse.sources.queries import scan_products_csv
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.versioned import VersionedTable


def merge_orders_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, upserting redelivered orders instead of duplicating them."""
    table = _new_table(spark, "orders", "order_date")
    for batch in _split_at_latest_load(Extract(spark, folder).read(ORDERS)):
        merges.merge_orders(table, batch)
    return to_client_types(table.read())


def merge_events_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page view, dropping duplicates no matter how late they arrive."""
    table = _new_table(spark, "page-views", "event_date")
    for batch in _split_at_latest_load(Extract(spark, folder).read(CLICKSTREAM)):
        merges.merge_page_views(table, batch)
    return table.read()


def merge_customers_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's current row, flagging those missing from the latest snapshot."""
    table = _new_table(spark, "customers")
    for batch in _split_at_latest_load(Extract(spark, folder).read(CUSTOMERS)):
        merges.merge_customers(table, batch)
    return table.read().drop("profile_load_date")


def merge_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 dimension after the latest snapshot, with each row's change type."""
    table = _new_table(spark, "customer-versions", merges.CLOSED_ON)
    history, latest = _split_at_latest_load(Extract(spark, folder).read(CUSTOMERS))
    merges.merge_customer_versions(table, history)
    before = table.read()
    is_affected = is_in_dates(
        merges.CLOSED_ON, merges.merge_customer_versions(table, latest)
    )
    after = table.read()
    diff = with_change_type(
        after.filter(is_affected), before.filter(is_affected), "customer_sk"
    )
    unchanged = after.filter(~is_affected).withColumn("change", lit(UNCHANGED))
    return to_client_types(
        diff.drop("before").unionByName(unchanged).drop(merges.CLOSED_ON)
    )


def merge_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the new catalog file into the stored catalog and return it with change types."""
    table = _new_table(spark, "catalog")
    merges.merge_catalog(table, Extract(spark, folder).read(PRODUCTS))
    merges.merge_catalog(table, scan_products_csv(spark, folder))
    return table.read()


def refresh_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order facts after the latest load, rekeyed for late-arriving snapshots."""
    extract = Extract(spark, folder)
    orders = extract.read(ORDERS)
    customers = extract.read(CUSTOMERS)
    latest_date = latest_load_date(
        orders.select("load_date").union(customers.select("load_date"))
    )
    facts = _new_table(spark, "order-facts", "order_date")
    dimension = _new_table(spark, "customer-versions", merges.CLOSED_ON)
    for batch in zip(
        _split_at_latest_load(orders, latest_date),
        _split_at_latest_load(customers, latest_date),
    ):
        refresh.refresh_facts(facts, dimension, *batch, extract.read(PRODUCTS))
    return to_client_types(refresh.facts_with_changes(facts))


def refresh_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily metrics after the latest load, flagging dates restated by late orders."""
    extract = Extract(spark, folder)
    daily_metrics = _new_table(spark, "daily-metrics")
    orders = _new_table(spark, "orders", "order_date")
    history, latest = _split_at_latest_load(extract.read(ORDERS))
    refresh.refresh_metrics(daily_metrics, orders, history, extract.read(PRODUCTS))
    before = daily_metrics.read()
    refresh.refresh_metrics(daily_metrics, orders, latest, extract.read(PRODUCTS))
    diff = with_change_type(
        daily_metrics.read(), before, "order_date", differs="restated"
    )
    return to_client_types(
        diff.withColumn("stored_gmv", col("before.daily_gmv")).drop("before")
    )


def run_day_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest load into all incremental tables and compare each date with a rebuild."""
    shop = Shop(Extract(spark, folder), sift=True)
    lake = Lake.temporary(spark)
    raw_dfs = [shop.raw(dataset) for dataset in DAILY_DATASETS]
    latest_date = latest_load_date(union_all(df.select("load_date") for df in raw_dfs))
    for batch in zip(*(_split_at_latest_load(df, latest_date) for df in raw_dfs)):
        loads = dict(zip(DAILY_DATASETS, batch)) | {PRODUCTS: shop.catalog()}
        merge_loads(lake, loads, sift=True)
    comparisons = compare_merged(lake, shop)
    return union_all(
        prepend_labels(df, table_name=name) for name, df in comparisons.items()
    )


def customer_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the daily customer snapshots into a change feed of inserts, updates and deletes."""
    return customer_change_feed(Extract(spark, folder).read(CUSTOMERS))


def _new_table(
    spark: SparkSession, name: str, date_column: str | None = None
) -> VersionedTable:
    return VersionedTable(spark, scratch_path(spark, name), date_column)


def _split_at_latest_load(
    raw: DataFrame, latest_date: date | None = None
) -> tuple[DataFrame, DataFrame]:
    latest_date = latest_date or latest_load_date(raw)
    return raw.filter(col("load_date") < latest_date), raw.filter(
        col("load_date") == latest_date
    )
