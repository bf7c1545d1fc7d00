"""Daily incremental pipeline for a lake that is too large to rebuild its marts every day."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS, PRODUCTS, Dataset
from tillhouse.dates import DateRange, latest_load_date
from tillhouse.incremental import merges, refresh
from tillhouse.incremental.id_index import IdIndex
from tillhouse.jobs.load import find_deliveries
from tillhouse.plans.shop import LakeShop
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize_all, scratch_scope
from tillhouse.sources.versioned import VersionedTable

# Incrementally maintained tables and their date partition columns (None if unpartitioned).
MERGED_TABLES = {
    "orders": "order_date",
    "page_views": "event_date",
    "customers": None,
    "catalog": None,
    "customer_versions": merges.CLOSED_ON,
    "order_facts": "order_date",
    "staged_orders": "order_date",
    "daily_metrics": None,
}


def merged_table(lake: Lake, name: str) -> VersionedTable:
    """Open one of the `MERGED_TABLES` at its latest version."""
    return lake.mart(f"merged/{name}", MERGED_TABLES[name])


def merged_indexes(lake: Lake) -> list[IdIndex]:
    """Return the indexes used to look up incoming IDs during a merge."""
    orders = merged_table(lake, "orders")
    page_views = merged_table(lake, "page_views")
    return [merges.order_index(orders), merges.page_view_index(page_views)]


def merge_days(lake: Lake, first: date | str, last: date | str | None = None) -> None:
    """Merge the raw files for a date or range into all `MERGED_TABLES`, reading no older files.

    Dates can be merged in any order, and an interrupted run is recovered by rerunning it. Merging
    never deletes an order, page view or snapshot; removing one requires a reload and a rebuild.
    """
    load_dates = find_deliveries(lake, DateRange.of(first, last))
    raw_dfs = {
        dataset: lake.bronze.read(dataset, load_dates.get(dataset))
        for dataset in (*load_dates, PRODUCTS)
    }
    reused = (ORDERS, CUSTOMERS, PRODUCTS)
    with scratch_scope(lake.spark):
        merge_loads(
            lake,
            raw_dfs | dict(zip(reused, materialize_all(*map(raw_dfs.get, reused)))),
        )


def merge_loads(
    lake: Lake, raw_dfs: Mapping[Dataset, DataFrame], sift: bool = False
) -> None:
    """Merge complete loads of all four datasets into the `MERGED_TABLES` concurrently.

    `sift` is intended for page views that are stored as a table; see `merges.merge_page_views`.
    """
    tables = {name: merged_table(lake, name) for name in MERGED_TABLES}
    orders = raw_dfs[ORDERS]
    customers = raw_dfs[CUSTOMERS]
    catalog = raw_dfs[PRODUCTS]
    run_concurrently(
        lake.spark,
        lambda: merges.merge_orders(tables["orders"], orders),
        lambda: merges.merge_page_views(
            tables["page_views"], raw_dfs[CLICKSTREAM], sift
        ),
        lambda: merges.merge_customers(tables["customers"], customers),
        lambda: merges.merge_catalog(
            tables["catalog"], catalog, latest_load_date(orders)
        ),
        lambda: refresh.refresh_facts(
            tables["order_facts"],
            tables["customer_versions"],
            orders,
            customers,
            catalog,
        ),
        lambda: refresh.refresh_metrics(
            tables["daily_metrics"], tables["staged_orders"], orders, catalog
        ),
    )


class MergedShop(LakeShop):
    """A lake's models, read from the merged tables where available and otherwise from silver.

    This lets reports skip deduplication across loads, which is often their largest shuffle.
    The merged tables hold only the current state, so `as_of` is not supported.
    """

    def __init__(self, lake: Lake, dates: DateRange | None = None) -> None:
        super().__init__(lake, dates)

    def latest_orders(self, through: str | None = None) -> DataFrame:
        return merged_table(self.lake, "orders").read(self.dates)

    def page_views(self, through: str | None = None) -> DataFrame:
        return merged_table(self.lake, "page_views").read(self.dates)

    def profiles(self) -> DataFrame:
        return merged_table(self.lake, "customers").read().drop("is_listed")

    def dim_customers(self, through: str | None = None) -> DataFrame:
        return (
            merged_table(self.lake, "customer_versions").read().drop(merges.CLOSED_ON)
        )
