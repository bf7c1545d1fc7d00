"""Tests that incremental merges are idempotent, order-independent and match a full rebuild."""

from __future__ import annotations

import re

import pytest

from tests.comparison import explain_plan
from tests.rows import (
    march_timestamp,
    customer,
    make_df,
    march_date,
    order,
    make_product,
    raw,
    values,
    view,
)
from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.incremental import merges, refresh
from tillhouse.incremental.audit import compare_by_date
from tillhouse.incremental.id_index import IdIndex
from tillhouse.jobs.compaction import compact
from tillhouse.plans import metrics
from tillhouse.plans.current import deduplicate_products
from tillhouse.plans.shop import LakeShop
from tillhouse.session import default_settings
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.versioned import VersionedTable

REBUILDS = {
    "orders": LakeShop.latest_orders,
    "page_views": LakeShop.page_views,
    "customers": LakeShop.profiles,
    "catalog": lambda shop: deduplicate_products(shop.catalog()),
    "customer_versions": LakeShop.dim_customers,
    "order_facts": LakeShop.fact_orders,
    "daily_metrics": lambda shop: metrics.fct_daily_metrics(shop.stg_orders()),
}


def test_compare_by_date_detects_shifted_nulls_duplicates_and_missing_dates(spark):
    schema = "day date, first string, second string"
    common_rows = [
        (None, "a", "b"),
        (march_date(1), "a", "b"),
        (march_date(1), "c", None),
    ]
    stored = [
        *common_rows,
        (march_date(2), "a", None),
        *[(march_date(3), "a", "b")] * 3,
    ]
    rebuilt = [
        *reversed(common_rows),
        (march_date(2), None, "a"),
        (march_date(3), "a", "b"),
        (march_date(4), "", ""),
    ]
    comparison_df = compare_by_date(
        make_df(spark, schema, stored), make_df(spark, schema, rebuilt), "day"
    )
    assert values(comparison_df, *comparison_df.columns) == [
        (march_date(1), 2, 2, True),
        (march_date(2), 1, 1, False),
        (march_date(3), 3, 1, False),
        (march_date(4), 0, 1, False),
        (None, 1, 1, True),
    ]


def test_id_lookup_does_not_shuffle_or_sort_index(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "event_date")
    incoming_df = raw(spark, CLICKSTREAM, view("E1", 1), view("E2", 2))
    merges.merge_page_views(table, incoming_df)
    index = IdIndex(table, "event_id", ["load_date", "event_date"])
    broadcast_disabled = default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, index.opened() as entries_df:
        index_plan, incoming_plan = explain_plan(
            index.matching(entries_df, incoming_df)
        ).split("Exchange")
    assert "Bucketed: true" in index_plan and "FileScan" not in incoming_plan
    assert not re.search("Sort|Python|Pandas|Arrow", index_plan)


def test_index_ids_stay_unique_after_rewrites_and_failed_merge(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), "event_date")
    for day in (2, 3):
        rows = view(f"E{day}", 1, load_date=march_date(day)), view(
            "undated", day, event_timestamp=None
        )
        merges.merge_page_views(table, raw(spark, CLICKSTREAM, *rows))
    assert compact(table) == {march_date(1)}
    redelivered_df = raw(
        spark,
        CLICKSTREAM,
        view("E2", 4),
        view("E3", 4),
        view("undated", 4),
        view("E4", 4),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *_: 1 / 0)
        merges.merge_page_views(table, redelivered_df)

    assert merges.merge_page_views(table, redelivered_df) == {march_date(4)}
    entries_df = IdIndex(table, "event_id", ["load_date", "event_date"]).find(
        redelivered_df
    )
    assert values(entries_df, "event_id") == values(table.read(), "event_id")
    assert values(entries_df, "event_id") == ["E2", "E3", "E4", "undated"]


def test_index_compaction_preserves_ids_and_writes_one_file_per_bucket(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), "event_date")
    index = merges.page_view_index(table)
    loads = [[view(f"E{day}-{n}", day) for n in range(40)] for day in (1, 2, 3)]

    def check_ids_and_count_files() -> int:
        with index.opened() as entries_df:
            assert values(entries_df, "event_id") == values(table.read(), "event_id")
            return len(entries_df.inputFiles())

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if name.startswith("in_force"):
            raise InterruptedError
        folder.create_file(name, text.encode())

    index.compact()
    for load in loads[:2]:
        merges.merge_page_views(table, raw(spark, CLICKSTREAM, *load))
    uncompacted_file_count = check_ids_and_count_files()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", fail_on_commit)
        index.compact()
    assert check_ids_and_count_files() == uncompacted_file_count > 8

    for _ in range(2):
        index.compact()
    assert check_ids_and_count_files() == 8 and len(index.superseded_folders()) == 2
    index.compact(bucket_bytes=500)
    assert check_ids_and_count_files() > 8
    redelivered_df = raw(spark, CLICKSTREAM, *loads[0], *loads[2])
    assert merges.merge_page_views(table, redelivered_df) == {march_date(3)}
    assert table.read().count() == 120


def test_catalog_merge_is_idempotent_and_reinserts_retired_products(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))

    def merge(day: int, *products: dict) -> list:
        merges.merge_catalog(
            table, make_df(spark, PRODUCTS.schema, products), march_date(day)
        )
        return values(table.read(), "product_id", "previous_price", "change")

    repriced = make_product("P1", base_price=60.0)
    retired = ("P2", 50.0, "retired")
    merge(1, make_product("P1"), make_product("P2"))
    assert (
        merge(2, repriced) == merge(2, repriced) == [("P1", 50.0, "updated"), retired]
    )
    assert merge(3, repriced) == [("P1", 60.0, "unchanged"), retired]
    assert merge(4, repriced, make_product("P2")) == [
        ("P1", 60.0, "unchanged"),
        ("P2", None, "inserted"),
    ]


def test_snapshot_predating_history_rewrites_only_affected_partitions(spark, tmp_path):
    facts = VersionedTable(spark, str(tmp_path / "facts"), "order_date")
    versions = VersionedTable(spark, str(tmp_path / "versions"), merges.CLOSED_ON)
    catalog_df = make_df(spark, PRODUCTS.schema, [make_product("P1")])
    orders_df = raw(spark, ORDERS, *(order(f"O{day}", day) for day in range(1, 6)))
    snapshots = [
        customer(customer_id, day)
        for customer_id in ("C1", "C2")
        for day in range(2, 6)
    ]
    refresh.refresh_facts(
        facts, versions, orders_df, raw(spark, CUSTOMERS, *snapshots), catalog_df
    )

    backdated_df = raw(
        spark, CUSTOMERS, customer("C1", 6, "Elite", updated_at="1970-01-01T00:00:00")
    )
    refresh.refresh_facts(facts, versions, raw(spark, ORDERS), backdated_df, catalog_df)
    assert values(versions.read_added(), "customer_tier", "valid_to") == [
        ("Elite", march_timestamp(2))
    ]
    assert values(facts.read_added(), "order_id") == ["O1"]
    assert values(refresh.facts_with_changes(facts), "change") == [
        "rekeyed",
        *["unchanged"] * 4,
    ]


def test_order_date_change_rewrites_only_old_and_new_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "order_date")
    merges.merge_orders(table, raw(spark, ORDERS, order("stays", 1), order("moves", 2)))
    invalid_order = order("stays", 1, total_amount=-1.0, load_date=march_date(3))
    rewritten_dates = merges.merge_orders(
        table, raw(spark, ORDERS, invalid_order, order("moves", 3))
    )
    assert rewritten_dates == {march_date(2), march_date(3)}
    assert values(
        table.read(), "order_id", "order_date", "first_load_date", "last_load_date"
    ) == [
        ("moves", march_date(3), march_date(2), march_date(3)),
        ("stays", march_date(1), march_date(1), march_date(1)),
    ]


def test_corrected_load_overwrites_previous_values(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "order_date")
    for status in ("PENDING", "REFUNDED", "CANCELLED"):
        merges.merge_orders(table, raw(spark, ORDERS, order("O1", 1, status=status)))
        assert values(table.read(), "status") == [status]


def test_stale_snapshot_does_not_reactivate_removed_customer(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    merges.merge_customers(table, raw(spark, CUSTOMERS, customer("C1", 2, "Elite")))
    merges.merge_customers(
        table, raw(spark, CUSTOMERS, customer("C1", 1), customer("C2", 1))
    )
    assert values(table.read(), "customer_id", "customer_tier", "is_listed") == [
        ("C1", "Elite", True),
        ("C2", "Starter", False),
    ]


def test_backdated_snapshot_splits_version_and_rekeys_later_orders(spark, tmp_path):
    facts = VersionedTable(spark, str(tmp_path / "facts"), "order_date")
    versions = VersionedTable(spark, str(tmp_path / "versions"), merges.CLOSED_ON)
    catalog_df = make_df(spark, PRODUCTS.schema, [make_product("P1")])
    for orders, snapshot in (
        ([order("early", 2), order("late", 4)], customer("C1", 1)),
        ([order("new", 5)], customer("C1", 3, "Elite", load_date=march_date(5))),
    ):
        loads = raw(spark, ORDERS, *orders), raw(spark, CUSTOMERS, snapshot)
        refresh.refresh_facts(facts, versions, *loads, catalog_df)

    assert values(versions.read(), "valid_from", "is_current") == [
        (march_timestamp(1), False),
        (march_timestamp(3), True),
    ]
    assert values(refresh.facts_with_changes(facts), "order_id", "change") == [
        ("early", "unchanged"),
        ("late", "rekeyed"),
        ("new", "inserted"),
    ]
    assert facts.dates_changed_since(1) == {march_date(4), march_date(5)}


def test_refresh_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    daily_metrics = VersionedTable(spark, str(tmp_path / "daily"))
    orders = VersionedTable(spark, str(tmp_path / "orders"), "order_date")
    catalog_df = make_df(spark, PRODUCTS.schema, [make_product("P1")])
    initial_df = raw(
        spark, ORDERS, order("O1", 1, load_date=march_date(2)), order("O2", 2)
    )
    corrected_df = raw(spark, ORDERS, order("O2", 2))
    refresh.refresh_metrics(daily_metrics, orders, initial_df, catalog_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily_metrics, "overwrite", lambda df, source_version: 1 / 0)
        refresh.refresh_metrics(daily_metrics, orders, corrected_df, catalog_df)

    refresh.refresh_metrics(daily_metrics, orders, corrected_df, catalog_df)
    assert values(daily_metrics.read(), "order_date", "cumulative_gmv") == [
        (march_date(2), 50)
    ]
