"""Tests that streaming results are unaffected by out-of-order loads and crashes."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import year

from tests.comparison import connect_duckdb
from tests.rows import (
    march_timestamp,
    customer,
    land,
    march_date,
    order,
    make_product,
    raw,
    values,
    view,
)
from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS
from tillhouse.incremental.id_index import IdIndex
from tillhouse.sources.extracts import Extract
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.versioned import VersionedTable
from tillhouse.sql_statements import statement
from tillhouse.streaming.base import StreamingJob
from tillhouse.streaming.customers import CustomerHistoryStream
from tillhouse.streaming.on_lake import open_stream
from tillhouse.streaming.orders import CheckoutMatchStream, DailyGmvStream
from tillhouse.streaming.page_views import (
    SlidingPageCountsStream,
    UniquePageViewsStream,
    VisitsStream,
)
from tillhouse.streaming.replay import replay


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


def fail_after(func):
    def call_and_raise(*args):
        func(*args)
        raise RuntimeError("the application was lost")

    return call_and_raise


def feed(job: StreamingJob, dataset, *rows) -> None:
    job.source.deliver(dataset, raw(job.spark, dataset, *rows))
    job.catch_up()


def test_page_counts_recover_from_crash_between_append_and_aggregation(
    inbox, tmp_path, monkeypatch
):
    job = SlidingPageCountsStream(inbox, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "append", fail_after(VersionedTable.append))
        feed(job, CLICKSTREAM, view("E1", 8, "03:00:00"))
    assert job.table("views").exists and not job.table("counts").exists

    feed(job, CLICKSTREAM, view("E1", 8, "03:00:00"))
    starts = [march_timestamp(8, time) for time in ("02:15", "02:30", "02:45", "03:00")]
    assert values(job.read(), "window_start", "page_views") == [
        (start, 1) for start in starts
    ]


def test_page_views_are_emitted_exactly_once_and_unmodified(
    spark, inbox, odd_extract, tmp_path
):
    job = UniquePageViewsStream(inbox, str(tmp_path))
    rows = replay(job, Extract(spark, odd_extract)).collect()
    source_rows = (
        connect_duckdb(odd_extract).sql(statement("timed_page_views")).fetchall()
    )
    source_events = {row[1:] for row in source_rows if row[1] is not None}
    assert sorted(row.event_id for row in rows) == sorted(
        {event[0] for event in source_events}
    )
    assert set(map(tuple, rows)) <= source_events
    assert len(list(Path(tmp_path, "checkpoint/commits").glob("[0-9]"))) == 3


def test_index_compaction_preserves_all_ids_after_crash(inbox, tmp_path, monkeypatch):
    job = UniquePageViewsStream(inbox, str(tmp_path))
    job.batches_per_compaction = 3
    loads = [[view(f"E{day}-{n}", day) for n in range(30)] for day in (1, 2, 3)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="was lost"
    ):
        patch.setattr(IdIndex, "compact", fail_after(IdIndex.compact))
        for load in loads:
            feed(job, CLICKSTREAM, *load)

    feed(job, CLICKSTREAM, *(view(f"E{day}-0", 4) for day in (1, 2, 3, 4)))
    assert job.read().count() == job.read().select("event_id").distinct().count() == 91
    assert job.superseded_folders() == [f"{tmp_path}/page_views/ids/entries"]


def test_late_view_merges_two_visits_across_midnight(inbox, tmp_path):
    job = VisitsStream(inbox, str(tmp_path))
    feed(job, CLICKSTREAM, view("E1", 1, "23:40:00"), view("E3", 2, "00:40:00"))
    assert job.read().count() == 2
    feed(job, CLICKSTREAM, view("E2", 2, "00:10:00"), view("E3", 2, "00:40:00"))
    assert job.read().collect() == [
        ("C1", march_timestamp(1, "23:40"), march_timestamp(2, "00:40"), 3)
    ]


def test_batch_retry_succeeds_after_superseded_folders_are_deleted(
    inbox, tmp_path, monkeypatch
):
    job = DailyGmvStream(inbox, str(tmp_path))
    for day in (1, 2):
        feed(job, ORDERS, order("O1", day))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "merge", fail_after(job.merge))
        feed(job, ORDERS, order("O1", 3))

    assert len(job.superseded_folders()) == 2
    for folder in job.superseded_folders():
        shutil.rmtree(folder)
    job.catch_up()
    assert values(job.read(), "order_date", "total_orders") == [(march_date(3), 1)]


def test_late_order_matches_earlier_checkout_across_midnight(inbox, tmp_path):
    job = CheckoutMatchStream(inbox, str(tmp_path))
    feed(job, CLICKSTREAM, view("E1", 1, "23:55:00", url="/checkout"))
    assert values(job.read(), "matched") == [False]
    feed(job, ORDERS, order("O1", 2, "00:05:00"), order("O2", 1, "23:54:59"))
    assert values(job.read(), "first_order_at") == [march_timestamp(2, "00:05")]


def test_backdated_snapshot_splits_existing_version(inbox, tmp_path):
    job = CustomerHistoryStream(inbox, str(tmp_path))
    feed(job, CUSTOMERS, customer("C1", 1), customer("C1", 3))
    assert job.read().count() == 1
    feed(job, CUSTOMERS, customer("C1", 2, "Elite", load_date=march_date(4)))
    assert values(job.read(), "valid_from", "customer_tier", "is_current") == [
        (march_timestamp(1), "Starter", False),
        (march_timestamp(2), "Elite", False),
        (march_timestamp(3), "Starter", True),
    ]


def test_running_stream_processes_newly_landed_files(lake):
    job = open_stream(lake, "checkout_matches")
    query = job.start()
    try:
        land(lake, CLICKSTREAM, view("E1", 1, url="/checkout"))
        query.processAllAvailable()
        land(lake, ORDERS, order("O1", 1, load_date=march_date(9)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().collect() == [
        ("E1", "C1", march_timestamp(1, "12:00"), march_timestamp(1, "12:00"), True)
    ]


def test_late_views_rewrite_only_affected_visit_partitions(inbox, tmp_path):
    job = VisitsStream(inbox, str(tmp_path))
    feed(job, CLICKSTREAM, *(view(f"E{day}", day) for day in range(1, 5)))
    epoch_view = view("ancient", 9, event_timestamp="1970-01-01T00:00:00")
    feed(
        job,
        CLICKSTREAM,
        epoch_view,
        view("late", 2, "12:30:00", load_date=march_date(9)),
    )
    added_df = job.table("visits", "ended_on").read_added()
    assert values(added_df, year("ended_on"), "page_views") == [(1970, 1), (2026, 2)]
    assert job.read().count() == 5


def test_snapshot_predating_history_adds_version_without_rewriting_others(
    inbox, tmp_path
):
    job = CustomerHistoryStream(inbox, str(tmp_path))
    tiers = [(1, "Starter"), (2, "Regular"), (3, "Select")]
    feed(
        job,
        CUSTOMERS,
        *(
            customer(customer_id, *tier)
            for customer_id in ("C1", "C2")
            for tier in tiers
        ),
    )
    feed(job, CUSTOMERS, customer("C1", 4, "Elite", updated_at="1970-01-01T00:00:00"))
    added_df = job.table("versions", "closed_on").read_added()
    assert values(added_df, "customer_tier", "valid_to") == [
        ("Elite", march_timestamp(1))
    ]
    assert job.read().count() == 7
