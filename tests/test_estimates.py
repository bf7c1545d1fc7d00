"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import connect_duckdb
from tillhouse.analytics import queries, sketches
from tillhouse.session import default_settings
from tillhouse.sql_statements import statement


@pytest.fixture(params=["large_extract", "odd_extract", "empty_extract"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimates: list, exact: list) -> None:
    """Assert that counts differ by at most 5% or 2, matching rows on their first two columns."""
    assert len(estimates) == len(exact)
    assert {row[:2]: row[2:] for row in estimates} == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    }


def test_active_customers(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT grain, date_trunc(grain, try_cast(time AS TIMESTAMP))::DATE AS start,
               count(DISTINCT customer_id)
        FROM (
            SELECT customer_id, event_timestamp AS time FROM raw_clickstream
            UNION ALL SELECT customer_id, order_timestamp FROM raw_orders
        ), unnest(['day', 'week', 'month']) AS grains(grain)
        WHERE customer_id IS NOT NULL AND start IS NOT NULL
        GROUP BY ALL
    """)
    estimates_df = queries.approx_active_customers(spark, folder)
    assert_counts_are_close(estimates_df.collect(), exact.fetchall())


def test_rolling_reach(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT DISTINCT referral_source, event_date,
               count(DISTINCT customer_id) OVER (source RANGE INTERVAL 6 DAYS PRECEDING),
               count(DISTINCT customer_id) OVER (source RANGE INTERVAL 29 DAYS PRECEDING)
        FROM ({statement("timed_page_views")})
        WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
        WINDOW source AS (PARTITION BY referral_source ORDER BY event_date)
    """)
    assert_counts_are_close(
        queries.approx_rolling_reach(spark, folder).collect(), exact.fetchall()
    )


def test_order_value_quantiles(spark, folder):
    groups = connect_duckdb(folder).sql(f"""
        SELECT date_trunc('month', order_date)::DATE, product_category,
               list(total_amount ORDER BY total_amount)
        FROM ({statement("stg_orders")}) WHERE total_amount IS NOT NULL GROUP BY ALL
    """)
    amounts_by_group = {row[:2]: row[2] for row in groups.fetchall()}
    estimates = queries.approx_order_value_quantiles(spark, folder).collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        assert row.order_rows == len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_frequent_pages(spark, folder):
    counts_sql = (
        "SELECT url, count(*) FROM raw_clickstream WHERE url IS NOT NULL GROUP BY url"
    )
    view_counts = dict(connect_duckdb(folder).sql(counts_sql).fetchall())
    total = sum(view_counts.values())
    estimates = queries.approx_frequent_pages(spark, folder).collect()
    assert {row.url for row in estimates} >= {
        url for url in view_counts if view_counts[url] >= 0.002 * total
    }
    for url, estimate, reported_total in estimates:
        assert view_counts[url] >= 0.001 * total
        assert abs(estimate - view_counts[url]) <= 0.0005 * total
        assert reported_total == total


def test_frequent_pages_finds_heavy_hitter_in_high_cardinality_urls(spark):
    urls_df = spark.range(400_000, numPartitions=3).selectExpr(
        "if(id % 500 = 0, '/', '/' || id) url"
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        [(url, estimate, total)] = sketches.frequent_pages(urls_df).collect()
    assert (url, total) == ("/", 400_000)
    assert estimate == pytest.approx(800, abs=0.0005 * total)
