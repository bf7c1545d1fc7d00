"""Queries that run each streaming job by replaying the extract in `folder`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import to_client_types
from tillhouse.sources.extracts import Extract
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import scratch_path
from tillhouse.streaming.base import StreamingJob
from tillhouse.streaming.customers import CustomerHistoryStream
from tillhouse.streaming.loads import LoadMonitorStream
from tillhouse.streaming.orders import (
    CheckoutMatchStream,
    DailyGmvStream,
    SilverOrdersStream,
)
from tillhouse.streaming.page_views import (
    SlidingPageCountsStream,
    UniquePageViewsStream,
    VisitsStream,
)
from tillhouse.streaming.replay import replay


def stream_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver orders, cleaned and enriched as their loads arrive."""
    lake = Lake.temporary(spark)
    extract = Extract(spark, folder)
    return _run_replay(SilverOrdersStream, spark, folder, lake, extract).drop(
        "ingested_at"
    )


def stream_dedup_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated page views from a stream that redelivers events."""
    return _run_replay(UniquePageViewsStream, spark, folder)


def stream_daily_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily order totals, updated whenever an order is redelivered."""
    return _run_replay(DailyGmvStream, spark, folder)


def stream_sliding_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return view counts per page type in one-hour windows that slide every 15 minutes."""
    return _run_replay(SlidingPageCountsStream, spark, folder)


def stream_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer visits, extended and merged as late page views arrive."""
    return _run_replay(VisitsStream, spark, folder)


def stream_checkout_order_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each checkout view matched to its subsequent order, if any."""
    return _run_replay(CheckoutMatchStream, spark, folder)


def stream_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer tier and city history, maintained from incoming snapshots."""
    return _run_replay(CustomerHistoryStream, spark, folder)


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume and lateness metrics for each load, computed as it arrives."""
    return _run_replay(LoadMonitorStream, spark, folder)


def _run_replay(
    job_class: type[StreamingJob], spark: SparkSession, folder: str, *job_args: object
) -> DataFrame:
    root = scratch_path(spark, "stream")
    job = job_class(Inbox(spark, f"{root}/inbox"), root, *job_args)
    return to_client_types(replay(job, Extract(spark, folder)))
