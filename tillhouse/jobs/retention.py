"""Retention job that expires old page views and preserves traffic history as daily counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.datasets import CLICKSTREAM
from tillhouse.dates import DateRange, distinct_dates, parse_day
from tillhouse.sources.lake import Lake
from tillhouse.sources.parquet import collect_partition_folders
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.versioned import VersionedTable

RETENTION_DAYS = 90
TRAFFIC_GROUP = ("event_date", "page_type", "device", "referral_source")


def expired_counts(lake: Lake) -> VersionedTable:
    """Return the table of `expired_views` counts per `TRAFFIC_GROUP` and `load_date`."""
    return lake.mart("expired_page_views", "event_date")


def expire_page_views(
    lake: Lake, run_date: date | str, retention_days: int = RETENTION_DAYS
) -> None:
    """Aggregate and delete silver page views older than the `retention_days` ending on `run_date`.

    Views with a null event date expire by load date. Whole partitions are deleted, so retained
    views are never read or rewritten. Counts are published before the delete. They are stored per
    load and never decrease, so recounting a load is idempotent, even if an interrupted run has
    already deleted part of it.
    """
    cutoff_date = DateRange.ending(parse_day(run_date), retention_days).first
    views_table = lake.silver(CLICKSTREAM)
    counts_table = expired_counts(lake)
    has_event_date = col("event_date").isNotNull()
    group_columns = [*TRAFFIC_GROUP, "load_date"]
    candidates_df = views_table.read(
        {day for day in views_table.dates() if day is None or day < cutoff_date}
    )
    expired_df = candidates_df.filter(has_event_date | (col("load_date") < cutoff_date))

    with scratch_scope(lake.spark):
        new_counts_df = materialize(
            expired_df.groupBy(group_columns).agg(count("*").alias("expired_views"))
        )
        dates = distinct_dates(new_counts_df, "event_date")
        all_counts_df = (
            new_counts_df.unionByName(counts_table.read(dates))
            if counts_table.exists
            else new_counts_df
        )
        totals_df = all_counts_df.groupBy(group_columns).agg(
            F.max("expired_views").alias("expired_views")
        )
        counts_table.replace_dates(dates, totals_df)
        views_table.empty(
            collect_partition_folders(
                new_counts_df.filter(has_event_date), ["event_date"]
            )
            | collect_partition_folders(
                new_counts_df.filter(~has_event_date), views_table.partitions
            )
        )
