"""How much the storing jobs shuffle. All ids and rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_rows, explain_plan
from tests.extracts import write_extract
from tests.rows import customer, make_df, march_date, order, make_product, values, view
from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, DAILY_DATASETS, ORDERS, PRODUCTS
from tillhouse.incremental import merges, refresh
from tillhouse.incremental import queries as incremental
from tillhouse.jobs import queries as jobs
from tillhouse.jobs import upkeep_queries as upkeep
from tillhouse.operators import dedup
from tillhouse.operators.graph import pagerank
from tillhouse.plans import star
from tillhouse.plans.shop import Shop
from tillhouse.sources import parquet
from tillhouse.sources.extracts import Extract


@pytest.fixture
def extract(spark, tmp_path) -> Extract:
    """Build three loads per daily dataset, each with 20 distinct records and one duplicate."""
    record_keys = [(i, day) for day in (1, 2, 12) for i in (0, *range(20))]
    extract_dir = write_extract(
        tmp_path,
        raw_orders=[order(f"O{day}-{i}", day) for i, day in record_keys],
        raw_clickstream=[view(f"E{day}-{i}", day) for i, day in record_keys],
        raw_customers=[customer(f"C{i}", day) for i, day in record_keys],
        raw_products=[make_product("P1")],
    )
    return Extract(spark, extract_dir)


@pytest.fixture
def ranked_rows(monkeypatch) -> list[int]:
    """Record the input row count of each `top_per_key` deduplication shuffle."""
    counts = []
    original_top_per_key = dedup.top_per_key

    def record_row_count(df, *args):
        counts.append(df.count())
        return original_top_per_key(df, *args)

    monkeypatch.setattr(dedup, "top_per_key", record_row_count)
    return counts


@pytest.mark.parametrize("words", [1, 2**20])
def test_duplicate_prefilter_has_no_false_negatives_at_any_size(spark, words):
    keys = [*map(str, range(300)), *map(str, range(20)), None, None]
    df = make_df(spark, "key string", zip(keys))
    unique_df, candidates_df = dedup.split_possible_duplicates(df, ["key"], words)
    assert {keys.count(key) for key in values(unique_df, "key")} == {1}
    assert values(unique_df.union(candidates_df), "key") == values(df, "key")


def test_duplicate_prefilter_does_not_change_cleaned_rows(spark, odd_extract):
    baseline, prefiltered = (
        Shop(Extract(spark, odd_extract), prefilter) for prefilter in (False, True)
    )
    for dataset in DAILY_DATASETS:
        assert_same_rows(
            prefiltered.silver(dataset).collect(), baseline.silver(dataset).collect()
        )
    assert_same_rows(
        prefiltered.page_views().collect(), baseline.page_views().collect()
    )


def test_merge_page_views_ranks_only_duplicates(lake, extract, ranked_rows):
    table = lake.mart("views", "event_date")
    merges.merge_page_views(table, extract.read(CLICKSTREAM), sift=True)
    assert ranked_rows == [6] and table.read().count() == 60


def test_snapshots_are_sorted_by_customer_hash_before_shuffle(extract):
    for model in (Shop(extract).dim_customers(), Shop(extract).profiles()):
        assert "Sort [xxhash64(customer_id" in explain_plan(model).split("Exchange")[1]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame written, in any format."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


def test_replace_partitions_skips_shuffle_for_clustered_input(
    extract, tmp_path, written_plans
):
    parquet.replace_partitions(
        extract.read(CLICKSTREAM), str(tmp_path / "views"), ["load_date"]
    )
    assert "Exchange" not in written_plans[0]
    assert len(list(tmp_path.glob("views/*/part-*.zstd.parquet"))) == 3


def test_count_distinct_marked_is_exact(spark):
    pairs = [(1, "a"), (1, "a"), (1, "b"), (1, None), (2, "a"), (2, "c"), (2, "d")]
    marked = dedup.mark_unique_keys(
        make_df(spark, "day int, key string", pairs), ["key"]
    )
    assert dict(
        marked.groupBy("day").agg(dedup.count_distinct_marked("key")).collect()
    ) == {
        1: 2,
        2: 3,
    }


def test_swap_in_marts_ranks_only_duplicates(spark, extract, ranked_rows):
    stages = upkeep.swap_in_marts(spark, extract.folder)
    assert max(ranked_rows) == 6
    assert values(stages.filter("model = 'dim_customers'"), "distinct_keys") == [20] * 5


def test_refresh_fact_orders_ranks_only_duplicates(spark, extract, ranked_rows):
    assert incremental.refresh_fact_orders(spark, extract.folder).count() == 60
    assert ranked_rows == [4, 4, 2, 2]


def test_share_staging_views_ranks_only_duplicates(spark, extract, ranked_rows):
    assert (
        values(upkeep.share_staging_views(spark, extract.folder), "row_count")
        == [20] * 15
    )
    assert ranked_rows == [4, 4, 4, 2, 2, 2]


def test_merge_dim_customers_ranks_only_duplicates(spark, extract, ranked_rows):
    assert incremental.merge_dim_customers(spark, extract.folder).count() == 60
    assert ranked_rows == [4, 2]


def test_landing_shuffles_only_when_not_clustered_by_load_date(
    spark, lake, written_plans
):
    views = spark.range(160, numPartitions=8).selectExpr(
        "id", *(f"string(id) AS {name}" for name in CLICKSTREAM.columns)
    )
    for day_expr in ("id DIV 16", "id % 10"):
        dated = views.selectExpr(
            "*", f"date_add('2026-03-01', int({day_expr})) AS load_date"
        )
        lake.bronze.land(CLICKSTREAM, dated)
        assert lake.bronze.read(CLICKSTREAM).count() == 160
    assert ["Exchange" in plan for plan in written_plans] == [False, True]


def test_pagerank_iterations_do_not_broadcast_graph(spark, written_plans):
    edges = make_df(
        spark, "source int, target int, share double", [(1, 2, 1.0), (2, 1, 1.0)]
    )
    assert dict(pagerank(edges).collect()) == pytest.approx({1: 0.5, 2: 0.5})
    iteration_plans = [plan for plan in written_plans if "change#" in plan]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)


def test_build_marts_ranks_only_duplicates(spark, extract, ranked_rows):
    models = jobs.build_marts(spark, extract.folder)
    assert values(models, "distinct_keys") == [1, 3, 20, 60, 60, 60, 60]
    assert max(ranked_rows) == 6


def test_undersized_duplicate_prefilter_has_few_false_positives(spark):
    df = spark.range(20_000).union(spark.range(192))
    _, candidates_df = dedup.split_possible_duplicates(df, ["id"], words=64)
    assert 2 * 192 <= candidates_df.count() < 2 * 192 + 100


def test_dim_customers_by_week_matches_dim_customers(spark, odd_extract):
    dirty_df = Shop(Extract(spark, odd_extract)).stg_customers()
    # Cover a week boundary, long gaps, and the minimum and maximum dates.
    times = [
        None,
        "0001-01-01",
        "2026-03-01 23:59:59",
        "2026-03-02",
        "2026-06-01",
        "9999-12-31",
    ]
    tied_rows = [
        ("gaps", tier, time) for time in times for tier in (None, "Select", "Elite")
    ]
    tied_df = make_df(
        spark, "customer_id string, customer_tier string, updated_at string", tied_rows
    )
    typed_df = tied_df.withColumn(
        "updated_at", tied_df.updated_at.cast("timestamp_ntz")
    )
    staged = dirty_df.unionByName(typed_df, allowMissingColumns=True)
    actual = star.dim_customers_by_week(staged)
    expected = star.dim_customers(staged)
    assert actual.dtypes == expected.dtypes
    assert sorted(actual.toJSON().collect()) == sorted(expected.toJSON().collect())


def test_initial_refresh_shuffles_and_writes_customer_history_once(
    lake, extract, written_plans
):
    facts = lake.mart("facts", "order_date")
    versions = lake.mart("versions", merges.CLOSED_ON)
    refresh.refresh_facts(
        facts, versions, *map(extract.read, (ORDERS, CUSTOMERS, PRODUCTS))
    )
    [history_plan] = [plan for plan in written_plans if "first_name" in plan]
    assert history_plan.split("Union")[0].count("Exchange") == 1
    assert versions.read().count() == facts.read().count() == 60


@pytest.mark.parametrize("words", [1, 2**20])
def test_match_prefilter_has_no_false_negatives_at_any_size(spark, words):
    unmatched_df, candidates_df = dedup.split_possible_matches(
        spark.range(300), spark.range(-5, 10), ["id"], words
    )
    assert min(values(unmatched_df, "id")) >= 10
    assert sorted(values(unmatched_df.union(candidates_df), "id")) == list(range(300))


def test_merge_does_not_shuffle_unaffected_versions(
    spark, lake, extract, written_plans
):
    table = lake.mart("versions", merges.CLOSED_ON)
    initial_df = extract.read(CUSTOMERS)
    late_df = make_df(
        spark,
        CUSTOMERS.raw_schema,
        [customer("C1", 5, "Elite", load_date=march_date(13))],
    )
    merges.merge_customer_versions(table, initial_df)
    assert merges.merge_customer_versions(table, late_df) == {
        march_date(5),
        march_date(12),
    }
    assert "Exchange" not in written_plans[-1].split("Union")[0]
    assert merges.merge_customer_versions(table, late_df) == set()
    staged = merges.staged_snapshots(initial_df.unionByName(late_df)).drop("load_date")
    merged = table.read().drop(merges.CLOSED_ON)
    rebuilt = star.dim_customers(staged)
    assert sorted(merged.toJSON().collect()) == sorted(rebuilt.toJSON().collect())
