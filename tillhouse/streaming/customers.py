"""Streaming job that builds customer history from snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.datasets import CUSTOMERS
from tillhouse.functions.keys import version_key
from tillhouse.functions.times import date_of
from tillhouse.incremental.merges import CLOSED_ON, staged_snapshots
from tillhouse.incremental.revisions import SnapshotLookback, replace_rows
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.operators.history import collapse_unchanged
from tillhouse.plans import star
from tillhouse.streaming.base import StreamingJob


class CustomerHistoryStream(StreamingJob):
    """Maintain the SCD Type 2 customer dimension, tracking changes to tier and city.

    Unchanged snapshots create no version but are still logged by date: after a backdated change,
    one of them marks where the previous values resume. Each batch replays a customer's log only
    within that customer's lookback window and relies on stored versions for earlier history.
    Versions are partitioned by end date.
    """

    inputs = (CUSTOMERS,)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df = filter_not_null(staged_snapshots(batch_df), "updated_at")
        log = self.table("snapshots", "updated_on", batch_id)
        log.append(
            staged_df.drop("load_date").withColumn("updated_on", date_of("updated_at"))
        )

        versions = self.table("versions", CLOSED_ON, batch_id)
        if not versions.exists:
            versions.append(_build_customer_versions(staged_df))
            return
        lookback = SnapshotLookback(staged_df)
        affected_df = lookback.rows_of(versions, "valid_to")
        version_starts_df = affected_df.select(
            "customer_id", *star.TRACKED_ATTRIBUTES, "valid_from"
        )
        replay_df = union_all(
            [
                lookback.rows_of(log, "updated_at"),
                version_starts_df.withColumnRenamed("valid_from", "updated_at"),
            ]
        )
        replace_rows(
            versions, affected_df, _build_customer_versions(replay_df), ["customer_sk"]
        )

    def read(self) -> DataFrame:
        return self.table("versions", CLOSED_ON).read().drop(CLOSED_ON)


def _build_customer_versions(snapshots_df: DataFrame) -> DataFrame:
    changes_df = collapse_unchanged(
        star.get_customer_snapshots(snapshots_df),
        "customer_id",
        star.TRACKED_ATTRIBUTES,
    )
    return changes_df.select(
        version_key("customer_id", "valid_from").alias("customer_sk"),
        "customer_id",
        *star.TRACKED_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "is_current",
        date_of("valid_to").alias(CLOSED_ON),
    )
