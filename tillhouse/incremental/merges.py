"""Upsert raw loads into deduplicated tables with one row per record or record version."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, struct

from tillhouse.dates import distinct_dates
from tillhouse.functions.times import date_of
from tillhouse.incremental.changes import RETIRED, with_change_type
from tillhouse.incremental.id_index import IdIndex
from tillhouse.incremental.revisions import SnapshotLookback, replace_rows
from tillhouse.operators.frames import union_all
from tillhouse.plans import current, silver, staging, star
from tillhouse.sources.parquet import append_partitioned, would_write_small_files
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.versioned import VersionedTable

# The partition column of the stored customer dimension: the date on which a version ends.
CLOSED_ON = "closed_on"


def order_index(table: VersionedTable) -> IdIndex:
    return IdIndex(table, "order_id", ["order_date"])


def page_view_index(table: VersionedTable) -> IdIndex:
    return IdIndex(table, "event_id", ["load_date", "event_date"])


def merge_orders(table: VersionedTable, raw: DataFrame) -> set[date | None]:
    """Upsert loads into one row per order and return the affected order_date partitions.

    A redelivered order may have a different date, so its existing row is located through the id
    index. Only partitions that have held it are rewritten, and only redelivered orders are
    deduplicated against existing rows. If a corrected load is reprocessed, its rows take precedence.
    """
    incoming = current.latest_orders(silver.valid_orders(raw))
    if not table.exists:
        return table.append(incoming)
    with scratch_scope(table.spark):
        incoming = materialize(incoming)
        index_entries = order_index(table).find(incoming)
        rewrite_dates = distinct_dates(index_entries, "order_date")
        existing = table.read(rewrite_dates)
        matched = existing.join(index_entries, "order_id", "left_semi")
        candidates = union_all([matched, incoming.withColumn("_is_new", lit(True))])
        merged = current.newest_offers(candidates, desc_nulls_last("_is_new")).drop(
            "_is_new"
        )
        unmatched = existing.join(index_entries, "order_id", "left_anti")
        return table.replace_dates(rewrite_dates, merged.unionByName(unmatched))


def merge_page_views(
    table: VersionedTable, raw: DataFrame, sift: bool = False
) -> set[date | None]:
    """Insert new page views and return the affected event_date partitions.

    This is append-only when loads arrive in order. An existing row is replaced only if its event
    appears in a late-arriving, earlier load. `sift` scans `raw` several times to shuffle less data.
    """
    page_views = silver.all_page_views(raw)
    incoming = current.deduplicate_page_views(page_views, sift)
    if not table.exists:
        should_shuffle = not sift or would_write_small_files(page_views, ["event_date"])
        return table.append(
            incoming, partial(append_partitioned, gather=should_shuffle)
        )
    with scratch_scope(table.spark):
        incoming = materialize(incoming)
        index_entries = page_view_index(table).find(incoming)
        # An id can have several index entries; the table holds the row from the earliest load.
        earliest_entry = F.min(struct("load_date", "event_date")).alias("stored")
        joined = incoming.join(
            index_entries.groupBy("event_id").agg(earliest_entry), "event_id", "left"
        )
        is_earlier_load = col("load_date") < col("stored.load_date")

        superseded = joined.filter(is_earlier_load).select(
            "event_id", "stored.event_date"
        )
        rewrite_dates = distinct_dates(superseded, "event_date")
        inserts = joined.filter(col("stored").isNull() | is_earlier_load).drop("stored")
        retained = table.read(rewrite_dates).join(superseded, "event_id", "left_anti")
        return table.replace_dates(rewrite_dates, inserts.unionByName(retained))


def merge_customers(table: VersionedTable, raw: DataFrame) -> None:
    """Merge snapshots into one row per customer, flagging those missing from the latest snapshot.

    A snapshot contains nearly every customer, so the table is unpartitioned and fully overwritten.
    """
    profiles = current.customer_profiles_by_load(
        silver.silver_customers(raw, sift=True)
    )
    if table.exists:
        profiles = profiles.unionByName(table.read().drop("is_listed"))
    load_dates = table.loads | distinct_dates(raw)
    is_listed = col("last_load_date") == max(load_dates, default=None)
    table.overwrite(
        current.latest_profiles(profiles).withColumn("is_listed", is_listed),
        loads=load_dates,
    )


def merge_customer_versions(table: VersionedTable, raw: DataFrame) -> set[date | None]:
    """Merge snapshots into the SCD Type 2 dimension and return the affected `CLOSED_ON` dates."""
    with scratch_scope(table.spark):
        return apply_snapshots(table, staged_snapshots(raw, store=table.exists))


def staged_snapshots(raw: DataFrame, store: bool = True) -> DataFrame:
    """Clean and stage customer loads, preserving `load_date`.

    `store` materializes the result, since a merge reads it in several jobs. An initial build,
    which processes the full history, skips that copy.
    """
    staged = staging.stg_customers(
        silver.silver_customers(raw, sift=True), keep=["load_date"]
    )
    return materialize(staged) if store else staged


def apply_snapshots(table: VersionedTable, snapshots: DataFrame) -> set[date | None]:
    """Merge the output of `staged_snapshots` into the dimension.

    A snapshot can only close, split or supersede versions of the same customer that end after it.
    Those versions are recomputed, and a partition is rewritten only if one of them changes.
    """
    incoming = snapshots.drop("load_date")
    if not table.exists:
        versions = _with_closed_on(star.dim_customers_by_week(incoming))
        return table.append(versions, partial(append_partitioned, gather=False))
    affected = SnapshotLookback(snapshots).rows_of(table, "valid_to")
    recomputed = _with_closed_on(
        star.dim_customers(star.versions_to_snapshots(affected).unionByName(incoming))
    )
    return replace_rows(table, affected, recomputed, ["customer_sk"])


def _with_closed_on(versions: DataFrame) -> DataFrame:
    return versions.withColumn(CLOSED_ON, date_of("valid_to"))


def merge_catalog(
    table: VersionedTable, incoming: DataFrame, load_date: date | None = None
) -> None:
    """Merge an incoming catalog into the table, recording each product's `change` type.

    Products missing from `incoming` are soft-deleted (marked retired), since old orders reference
    them. A retired product that reappears counts as an insert. The table records `load_date`, so
    merging the same catalog again for that date preserves the original change types.
    """
    products = current.deduplicate_products(incoming)
    existing = active = products.limit(0)
    if table.exists:
        existing = table.read().select(products.columns)
        active = table.read().filter(col("change") != RETIRED).select(products.columns)
        differences = products.exceptAll(active).union(active.exceptAll(products))
        if load_date in table.loads and differences.isEmpty():
            return
    upserts = with_change_type(products, active, "product_id").select(
        *products.columns, col("before.base_price").alias("previous_price"), "change"
    )
    retired = existing.join(incoming, "product_id", "left_anti").withColumns(
        {"previous_price": col("base_price"), "change": lit(RETIRED)}
    )
    table.overwrite(
        upserts.unionByName(retired), loads=[load_date] if load_date else []
    )
