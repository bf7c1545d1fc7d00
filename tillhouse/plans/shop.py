"""Warehouse models, built on demand from an extract or a lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS, PRODUCTS, Dataset
from tillhouse.dates import DateRange, date_span
from tillhouse.plans import current, metrics, silver, staging, star
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.extracts import Extract
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize_all


class Shop:
    """Builds the lazy base DataFrames used by most queries from raw source data.

    `through` is the last source column the caller needs. Later columns may be null; see
    `silver.nullify_unused_columns`. With `sift`, deduplication shuffles only potential duplicates.
    """

    def __init__(self, source: Extract | Bronze, sift: bool = False) -> None:
        self.deliveries = source
        self.sift = sift

    def raw(self, dataset: Dataset, through: str | None = None) -> DataFrame:
        df = self.deliveries.read(dataset)
        return (
            df
            if through is None
            else silver.nullify_unused_columns(df, dataset, through)
        )

    def catalog(self) -> DataFrame:
        return self.raw(PRODUCTS)

    def silver(self, dataset: Dataset, through: str | None = None) -> DataFrame:
        return silver.clean(
            dataset, self.raw(dataset, through), self.catalog(), self.sift
        )

    def order_offers(self, through: str | None = None) -> DataFrame:
        """Return one row per valid order and load."""
        return current.order_offers(
            silver.valid_orders(self.raw(ORDERS, through), self.sift)
        )

    def latest_orders(self, through: str | None = None) -> DataFrame:
        """Return the latest version of each valid order."""
        return current.newest_offers(self.order_offers(through))

    def page_views(self, through: str | None = None) -> DataFrame:
        """Return deduplicated page views, keeping the record from the earliest load."""
        page_views_df = silver.all_page_views(self.raw(CLICKSTREAM, through))
        return current.deduplicate_page_views(page_views_df, self.sift)

    def profiles(self) -> DataFrame:
        """Return the most recently updated profile for each customer."""
        return current.latest_profiles(
            current.customer_profiles_by_load(self.silver(CUSTOMERS))
        )

    def stg_orders(
        self, through: str | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        return staging.stg_orders(self.silver(ORDERS, through), keep)

    def stg_customers(self, through: str | None = None) -> DataFrame:
        return staging.stg_customers(self.silver(CUSTOMERS, through))

    def stg_clickstream(self, through: str | None = None) -> DataFrame:
        return staging.stg_clickstream(self.silver(CLICKSTREAM, through))

    def dim_customers(self, through: str | None = None) -> DataFrame:
        return star.dim_customers(self.stg_customers(through))

    @cached_property
    def customer_calendar(self) -> DateRange | None:
        """The date range from the first to the last customer load."""
        return date_span(self.raw(CUSTOMERS))

    def fact_orders(self) -> DataFrame:
        dim_customers_df = self.dim_customers(through="customer_id")
        return star.fact_orders(
            self.stg_orders(), dim_customers_df, self.customer_calendar
        )

    def models(self, through: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
        """Return the three staging models and four marts by name; `through` is set per model."""
        through = through or {}
        orders_df, dim_customers_df = self._reusable(
            self.stg_orders(), self.dim_customers(through.get("dim_customers"))
        )
        return {
            "stg_orders": orders_df,
            "stg_customers": self.stg_customers(through.get("stg_customers")),
            "stg_clickstream": self.stg_clickstream(through.get("stg_clickstream")),
            "dim_customers": dim_customers_df,
            "dim_products": star.dim_products(orders_df),
            "fact_orders": star.fact_orders(
                orders_df, dim_customers_df, self.customer_calendar
            ),
            "fct_daily_metrics": metrics.fct_daily_metrics(orders_df),
        }

    def _reusable(self, *models: DataFrame) -> Sequence[DataFrame]:
        """Materialize models so that downstream models do not recompute the cleaning steps."""
        return materialize_all(*models)


class LakeShop(Shop):
    """Builds the same models from a lake's existing bronze and silver tables, without recleaning.

    `dates` prunes orders and page views to the partitions in that range; it does not filter raw
    data or the customer history. `as_of` excludes loads after that date, which reproduces a
    report as it was before later data restated it.
    """

    def __init__(
        self, lake: Lake, dates: DateRange | None = None, as_of: date | None = None
    ) -> None:
        super().__init__(lake.bronze)
        self.lake = lake
        self.dates = dates
        self.as_of = as_of

    def raw(self, dataset: Dataset, through: str | None = None) -> DataFrame:
        df = super().raw(dataset, through)
        return self._known(df) if dataset.is_daily else df

    def silver(self, dataset: Dataset, through: str | None = None) -> DataFrame:
        dates = self.dates if dataset.date_column else None
        return self._known(self.lake.silver(dataset).read(dates)).drop("ingested_at")

    def order_offers(self, through: str | None = None) -> DataFrame:
        return current.order_offers(self.silver(ORDERS))

    def page_views(self, through: str | None = None) -> DataFrame:
        df = self.silver(CLICKSTREAM)
        pruned_df = (
            df
            if through is None
            else silver.nullify_unused_columns(df, CLICKSTREAM, through)
        )
        return current.deduplicate_page_views(pruned_df)

    @cached_property
    def customer_calendar(self) -> DateRange | None:
        return DateRange.spanning(self.lake.silver(CUSTOMERS).loads())

    def _reusable(self, *models: DataFrame) -> Sequence[DataFrame]:
        return models

    def _known(self, df: DataFrame) -> DataFrame:
        return df if self.as_of is None else df.filter(col("load_date") <= self.as_of)


# A Shop instance, or the path to a loaded lake's root or to an extract.
Source = Shop | str


def open_shop(spark: SparkSession, source: Source, sift: bool = False) -> Shop:
    if isinstance(source, Shop):
        return source
    lake = Lake.under(spark, source)
    return LakeShop(lake) if lake.is_loaded() else Shop(Extract(spark, source), sift)
