"""Incrementally refresh the order marts from new loads. Tables are partitioned by order_date."""

from __future__ import annotations

from collections.abc import Set
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exists, lit, when

from tillhouse.dates import DateRange, distinct_dates
from tillhouse.functions.times import date_of, is_in_dates
from tillhouse.incremental.changes import INSERTED, UNCHANGED
from tillhouse.incremental.merges import apply_snapshots, staged_snapshots
from tillhouse.incremental.revisions import SnapshotLookback
from tillhouse.operators.frames import union_all
from tillhouse.plans import metrics, silver, staging, star
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.versioned import VersionedTable

_AUDIT_COLUMNS = ("load_date", "previous_customer_sk", "refreshed_in")

# The columns that determine a fact's customer surrogate key.
_VERSION_LOOKUP_COLUMNS = ["customer_id", "order_timestamp", "order_date"]


def refresh_facts(
    facts: VersionedTable,
    dimension: VersionedTable,
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    catalog: DataFrame,
) -> None:
    """Apply new customer and order loads to the stored dimension and order facts.

    A backdated snapshot changes which version was valid at order time, so that customer's later
    facts are rekeyed. Only partitions in which a surrogate key changes are rewritten.
    """

    def update_dimension() -> DataFrame:
        snapshots = staged_snapshots(raw_customers, store=dimension.exists)
        apply_snapshots(dimension, snapshots)
        return snapshots

    with scratch_scope(facts.spark):
        snapshots, orders, load_dates = run_concurrently(
            facts.spark,
            update_dimension,
            lambda: materialize(_stage_raw_orders(raw_orders, catalog)),
            lambda: distinct_dates(raw_orders),
        )
        facts_df = star.fact_orders(
            orders, *_get_candidate_versions(orders, dimension), keep=["load_date"]
        )
        facts_df, rewrite_dates = (
            facts_df.withColumn("previous_customer_sk", lit(None).cast("string")),
            set(),
        )
        if facts.exists:
            affected_facts = SnapshotLookback(snapshots).rows_of(
                facts, "order_timestamp"
            )
            key_changes = _find_changed_customer_keys(affected_facts, dimension)
            rewrite_dates, retained = _plan_partition_rewrite(
                facts, load_dates, distinct_dates(key_changes, "order_date")
            )
            rekeyed = (
                retained.drop("previous_customer_sk")
                .withColumnRenamed("customer_sk", "previous_customer_sk")
                .join(key_changes, _VERSION_LOOKUP_COLUMNS, "left")
                .withColumn(
                    "customer_sk", coalesce("customer_sk", "previous_customer_sk")
                )
            )
            facts_df = union_all([facts_df, rekeyed])
        output_df = facts_df.withColumn("refreshed_in", lit(facts.version + 1))
        facts.replace_dates(rewrite_dates, output_df, loads=load_dates)


def _find_changed_customer_keys(
    affected_facts: DataFrame, dimension: VersionedTable
) -> DataFrame:
    """Return the new `customer_sk` for each customer and order time whose stored key is stale."""
    stored_sk = col("customer_sk").alias("stored_sk")
    lookup_keys = materialize(
        affected_facts.select(*_VERSION_LOOKUP_COLUMNS, stored_sk).distinct()
    )
    rekeyed = star.with_customer_as_of(
        lookup_keys, "order_timestamp", *_get_candidate_versions(lookup_keys, dimension)
    )
    return materialize(
        rekeyed.filter("customer_sk != stored_sk").drop("stored_sk").distinct()
    )


def _get_candidate_versions(
    orders: DataFrame, dimension: VersionedTable
) -> tuple[DataFrame, DateRange | None]:
    """Return the dimension versions that materialized `orders` can match, and the order date range.

    A version is needed only if it was valid on at least one of the order dates.
    """
    order_dates = sorted(distinct_dates(orders, "order_date") - {None})
    versions = dimension.read(
        dimension.dates_from(order_dates[0]) if order_dates else ()
    )
    start_date = date_of("valid_from")
    end_date = date_of("valid_to")
    covers_order_date = exists(
        lit(order_dates).cast("array<date>"),
        lambda day: day.between(start_date, end_date),
    )
    return versions.filter(
        start_date.isin(order_dates) | covers_order_date
    ), DateRange.spanning(order_dates)


def facts_with_changes(facts: VersionedTable) -> DataFrame:
    """Return all facts with their change type and previous customer key for the latest refresh."""
    was_refreshed = col("refreshed_in") == facts.version
    previous_sk = when(was_refreshed, col("previous_customer_sk")).otherwise(
        col("customer_sk")
    )
    change_type = (
        when(previous_sk.isNull(), INSERTED)
        .when(previous_sk != col("customer_sk"), "rekeyed")
        .otherwise(UNCHANGED)
    )
    facts_df = facts.read()
    return facts_df.select(
        *facts_df.drop(*_AUDIT_COLUMNS).columns,
        change_type.alias("change"),
        previous_sk.alias("previous_customer_sk"),
    )


def refresh_metrics(
    daily_metrics: VersionedTable,
    orders: VersionedTable,
    raw: DataFrame,
    catalog: DataFrame,
) -> None:
    """Add order loads to the orders table and restate the affected daily metrics.

    Distinct counts are not additive, so the changed dates are re-aggregated from the stored
    orders. The running metrics depend only on the daily totals and are fully recomputed.
    """
    staged = _stage_raw_orders(raw, catalog)
    load_dates = distinct_dates(raw)
    rewrite_dates = set()
    if orders.exists:
        rewrite_dates, retained = _plan_partition_rewrite(orders, load_dates)
        staged = retained.unionByName(staged)
    orders.replace_dates(rewrite_dates, staged, loads=load_dates)

    # This also recovers from an earlier run that failed between the two table writes.
    changed_dates = orders.dates_changed_since(daily_metrics.source_version)
    totals = metrics.daily_totals(orders.read(changed_dates))
    if daily_metrics.exists:
        unchanged = daily_metrics.read().filter(
            ~is_in_dates("order_date", changed_dates)
        )
        totals = totals.unionByName(unchanged.drop(*metrics.TREND_COLUMNS))
    daily_metrics.overwrite(metrics.with_trends(totals), source_version=orders.version)


def _stage_raw_orders(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    staged = staging.stg_orders(
        silver.silver_orders(raw, catalog, sift=True), keep=["load_date"]
    )
    return staged.drop("product_name", "product_category")


def _plan_partition_rewrite(
    table: VersionedTable, load_dates: Set[date], extra_dates: Set[date] = frozenset()
) -> tuple[set[date | None], DataFrame]:
    """Return the partition dates to rewrite for `load_dates`, and the rows to retain in them.

    The dates are `extra_dates` plus every partition with rows from a load being reprocessed.
    """
    reprocessed_loads = table.loads & load_dates
    is_replaced = is_in_dates("load_date", reprocessed_loads)
    rewrite_dates = set(extra_dates)
    if reprocessed_loads:
        rewrite_dates |= distinct_dates(table.read().filter(is_replaced), "order_date")
    return rewrite_dates, table.read(rewrite_dates).filter(~is_replaced)
