"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.comparison import assert_same_rows, explain_plan
from tests.rows import land, make_product, view
from tillhouse.analytics import queries as reports
from tillhouse.datasets import CLICKSTREAM, DAILY_DATASETS, ORDERS
from tillhouse.plans import queries as models
from tillhouse.plans import silver, staging, star
from tillhouse.plans.shop import Shop, open_shop
from tillhouse.session import default_settings
from tillhouse.sources.scratch import materialize
from tillhouse.streaming import queries as streams


@pytest.fixture
def shop(spark, small_extract) -> Shop:
    return open_shop(spark, small_extract)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, including materialized intermediates."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        models.fact_page_views,
        reports.customer_overview,
        reports.revenue_cube,
        reports.last_touch_attribution,
        reports.sessionize_by_gap,
        reports.category_calendar_trends,
        reports.frequent_product_sets,
        reports.markov_channel_attribution,
        streams.stream_dedup_clickstream,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_extract, written_plans, query
):
    forbidden = "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition"
    for plan in (explain_plan(query(spark, small_extract)), *written_plans):
        assert not re.search(forbidden, plan)


def test_anonymous_views_bypass_point_in_time_join_and_reuse_exchange(
    spark, small_extract
):
    facts_df = models.fact_page_views(spark, small_extract)
    facts_df.collect()
    final_plan = explain_plan(facts_df).split("== Initial Plan ==")[0]
    above_union, join_branch, bypass_branch = re.split(
        r"Union|Filter.*isnull\(substring\(customer", final_plan
    )
    assert "Join" in join_branch and "Join" not in above_union + bypass_branch
    assert "ReusedExchange" in final_plan


def test_partial_dedup_runs_before_single_shuffle(shop):
    after_shuffle, before_shuffle = explain_plan(shop.stg_clickstream()).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit.*Partial", before_shuffle)
    assert re.search(r"WindowGroupLimit.*Final", after_shuffle)


def test_scan_prunes_columns_and_pushes_down_null_key_filter(shop):
    plan = explain_plan(shop.page_views(through="session_id"), "formatted")
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "load_date",
        "event_id",
        "session_id",
        "event_timestamp",
    }
    assert "PushedFilters: [IsNotNull(event_id)]" in plan


@pytest.mark.parametrize("dataset", DAILY_DATASETS, ids=lambda dataset: dataset.name)
def test_pruning_trailing_columns_preserves_leading_columns(
    spark, odd_extract, dataset
):
    shop = open_shop(spark, odd_extract)
    full_rows = shop.silver(dataset).collect()
    for count, last_column in enumerate(dataset.columns, start=1):
        selected_columns = ["load_date", *dataset.columns[:count]]
        expected = [[row[name] for name in selected_columns] for row in full_rows]
        assert_same_rows(
            shop.silver(dataset, last_column).select(*selected_columns).collect(),
            expected,
        )


def test_catalog_is_broadcast_only_below_threshold(spark, shop):
    assert "BroadcastHashJoin" in explain_plan(shop.silver(ORDERS))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in explain_plan(shop.silver(ORDERS))


def test_collapsed_customer_dimension_uses_single_shuffle(shop):
    changes_df = star.dim_customers_changes(
        star.dim_customers(materialize(shop.stg_customers()))
    )
    assert explain_plan(changes_df).count("Exchange") == 1


def test_point_in_time_join_uses_skew_join_for_hot_customer(spark, shop):
    facts_df = spark.range(50_000, numPartitions=8).withColumns(
        {
            "customer_id": when(col("id") % 2 == 0, "hot").otherwise(F.hex("id")),
            "time": expr("timestampadd(SECOND, id, TIMESTAMP_NTZ '2026-03-02')"),
        }
    )
    joined_df = star.with_customer_as_of(
        facts_df, "time", shop.dim_customers(), shop.customer_calendar
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with default_settings(spark, skew_join_settings):
        assert len(joined_df.collect()) == 50_000
    assert "SortMergeJoin(skew=true)" in explain_plan(joined_df)


def test_page_view_filter_does_not_reparse_json(lake):
    land(lake, CLICKSTREAM, view("E1", 1))
    staged_df = staging.stg_clickstream(
        silver.silver_clickstream(lake.bronze.read(CLICKSTREAM))
    )
    assert explain_plan(staged_df, "formatted").count("from_json(ArrayType") == 1
