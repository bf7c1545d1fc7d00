"""Reconcile the incrementally maintained tables against a full rebuild from all loads.

They diverge when a day was loaded but never merged, or when a corrected load removed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, xxhash64

from tillhouse.functions.times import date_of
from tillhouse.incremental.daily import merged_table
from tillhouse.plans import metrics
from tillhouse.plans.shop import Shop
from tillhouse.quality.checks import Check, CheckReport, run_checks
from tillhouse.sources.lake import Lake


def compare_by_date(
    stored_df: DataFrame, rebuilt_df: DataFrame, time_column: str
) -> DataFrame:
    """Return both tables' row counts and whether their rows match, per date of `time_column`.

    The comparison uses a checksum: the sum of 64-bit row hashes over the columns of `rebuilt_df`.
    Unlike a set difference, this shuffles one row per date and task instead of both tables.
    """
    columns = [col(field.name).cast(field.dataType) for field in rebuilt_df.schema]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select(date_of(time_column), lit(sign), row_hash).toDF(
            "row_date", "sign", "hash"
        )

    sign = col("sign")
    return (
        hash_rows(stored_df, 1)
        .union(hash_rows(rebuilt_df, -1))
        .groupBy("row_date")
        .agg(
            count_if(sign > 0).alias("stored_rows"),
            count_if(sign < 0).alias("rebuilt_rows"),
            (F.sum(sign * col("hash")) == 0).alias("matches"),
        )
    )


def compare_merged(lake: Lake, shop: Shop) -> dict[str, DataFrame]:
    """Run `compare_by_date` on each merged table used by reports, against its model in `shop`."""
    rebuilds = {
        "orders": (shop.latest_orders(), "order_date"),
        "page_views": (shop.page_views(), "event_date"),
        "customers": (shop.profiles(), "updated_at"),
        "customer_versions": (shop.dim_customers(), "valid_from"),
        "order_facts": (shop.fact_orders(), "order_date"),
        "daily_metrics": (metrics.fct_daily_metrics(shop.stg_orders()), "order_date"),
    }
    return {
        name: compare_by_date(merged_table(lake, name).read(), rebuilt_df, time_column)
        for name, (rebuilt_df, time_column) in rebuilds.items()
    }


def audit_merged(lake: Lake, shop: Shop) -> CheckReport:
    """Run one reconciliation check per merged table, counting each mismatched date as a failure."""

    def is_mismatch(matches: Column) -> Column:
        return ~matches

    comparisons = compare_merged(lake, shop)
    checks = [
        Check(name, "matches", "equals_rebuild", is_mismatch) for name in comparisons
    ]
    return run_checks(comparisons, checks)
