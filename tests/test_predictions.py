"""Tests that the models beat simple baselines on the holdout period, without data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import connect_duckdb
from tests.extracts import LOAD_DATES, write_extract
from tests.rows import march_timestamp, make_df, values, view
from tillhouse.dates import DateRange
from tillhouse.ml import buyers, forecast, queries, sessions
from tillhouse.ml.recommendations import fit_product_factors, recommend
from tillhouse.plans.shop import open_shop
from tillhouse.sql_statements import statement

CUTOFF = "(SELECT max(load_date) - 27 FROM {})"
ORDER_CUTOFF = CUTOFF.format("raw_orders")
VIEW_CUTOFF = CUTOFF.format("raw_clickstream")
ORDERS = f"(FROM ({statement('latest_orders')}) WHERE order_date IS NOT NULL)"

# Reference SQL for the rows each classifier must score, with their labels.
SCORED_ROWS = {
    queries.order_refund_risk: f"""
        SELECT order_id, status <> 'COMPLETED' FROM {ORDERS}
        WHERE status IN ('COMPLETED', 'CANCELLED', 'REFUNDED') AND order_date >= {ORDER_CUTOFF}
    """,
    queries.repeat_purchase_model: f"""
        SELECT customer_id, count(*) FILTER (order_date < {ORDER_CUTOFF}) AS prior,
               bool_or(order_date - {ORDER_CUTOFF} BETWEEN 0 AND 27)
        FROM {ORDERS} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING prior > 0
    """,
    queries.session_conversion_model: f"""
        SELECT session_id, bool_or(page_type = 'conversion')
        FROM ({statement("numbered_session_views")}) GROUP BY session_id
        HAVING count(*) FILTER (place <= 2 AND page_type <> 'conversion') = 2
           AND min(event_date) >= {VIEW_CUTOFF}
    """,
}


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    negatives_below = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return negatives_below.mean() / len(negatives)


def split_purchases_at_cutoff(
    extract_dir: str,
) -> tuple[dict[str, set[str]], set[tuple[str, str]]]:
    """Return each customer's pre-cutoff products and the holdout (customer, product) pairs."""
    rows = connect_duckdb(extract_dir).sql(
        f"SELECT customer_id, product_id, order_date < {ORDER_CUTOFF} FROM {ORDERS} "
        "WHERE customer_id IS NOT NULL AND product_id IS NOT NULL"
    )
    purchased, holdout_pairs = defaultdict(set), set()
    for customer, product, before_cutoff in rows.fetchall():
        if before_cutoff:
            purchased[customer].add(product)
        else:
            holdout_pairs.add((customer, product))
    return purchased, holdout_pairs


@pytest.mark.parametrize(
    ("query", "least_area", "calibration"),
    [
        (queries.order_refund_risk, 0.65, 0.06),
        (queries.repeat_purchase_model, 0.8, 0.15),
        (queries.session_conversion_model, 0.65, 0.05),
    ],
)
def test_classifier_holdout_auc_and_calibration(
    spark, large_extract, query, least_area, calibration
):
    *_, labels, probabilities = map(
        np.array, zip(*query(spark, large_extract).collect())
    )
    assert area_under_roc(labels, probabilities) >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=calibration)


@pytest.mark.parametrize("query", SCORED_ROWS)
def test_classifier_scores_all_eligible_rows_in_dirty_data(spark, odd_extract, query):
    scored = query(spark, odd_extract).collect()
    expected = connect_duckdb(odd_extract).sql(SCORED_ROWS[query]).fetchall()
    assert expected and sorted(row[:-1] for row in scored) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in scored)


def test_holdout_outcomes_do_not_leak_into_predictions(spark, small_extract):
    shop = open_shop(spark, small_extract)
    cutoff = date(2026, 4, 3)
    orders = shop.latest_orders()
    before_cutoff = col("order_date") < cutoff
    keeps_status = before_cutoff | (col("status") != "COMPLETED")
    refunded = orders.withColumn(
        "status", when(~keeps_status, "REFUNDED").otherwise(col("status"))
    )
    horizon = DateRange(cutoff, cutoff + timedelta(13))

    def predict(order_dfs, staged_orders):
        refund_risks = buyers.predict_refund_risk(order_dfs[0], shop.catalog(), cutoff)
        repeat_purchases = buyers.predict_repeat_purchase(order_dfs[1], cutoff)
        forecasts = forecast.forecast_by_category(staged_orders, horizon)
        return [
            row[-1]
            for row in values(refund_risks, "order_id", "probability")
            + values(repeat_purchases, "customer_id", "probability")
            + values(forecasts, "product_category", "order_date", "forecast_gmv")
        ]

    expected = predict([orders, orders], shop.stg_orders())
    actual = predict(
        [refunded, orders.filter(before_cutoff)],
        shop.stg_orders().filter(before_cutoff),
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_holdout_outcomes_do_not_leak_into_recommendations_or_session_scores(
    spark, small_extract
):
    shop = open_shop(spark, small_extract)
    cutoff = date(2026, 4, 3)
    orders = shop.latest_orders()
    views = shop.page_views()
    expected, actual = (
        values(recommend(df, cutoff), "customer_id", "position", "product_id")
        for df in (orders, orders.filter(col("order_date") < cutoff))
    )
    assert expected and actual == expected

    scored = sessions.predict_session_conversion(views, cutoff)
    probabilities = dict(values(scored, "session_id", "probability"))
    is_outcome = col("session_id").isin(list(probabilities)) & (
        col("page_type") == "conversion"
    )
    unconverted = sessions.predict_session_conversion(
        views.filter(~is_outcome.eqNullSafe(True)), cutoff
    )
    assert any(row[1] for row in scored.collect())
    assert dict(values(unconverted, "session_id", "probability")) == pytest.approx(
        probabilities
    )


def test_segment_features_match_standardized_log_rfm(spark, odd_extract):
    rfm = connect_duckdb(odd_extract).sql(statement("customer_rfm"))
    expected = sorted(
        rfm.select("customer_id, recency_days, frequency, monetary").fetchall()
    )
    actual = sorted(queries.customer_segments(spark, odd_extract).collect())
    assert [row[0] for row in actual] == [row[0] for row in expected]
    log_rfm = np.log1p([row[1:] for row in expected])
    standardized = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert np.array([row[1:4] for row in actual]) == pytest.approx(
        standardized, abs=1e-9
    )


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, large_extract):
    rows = np.array(
        [row[1:] for row in queries.customer_segments(spark, large_extract).collect()]
    )
    points = rows[:, :3]
    segments = rows[:, 3].astype(int)
    assert points.mean(axis=0) == pytest.approx([0, 0, 0], abs=1e-9)
    assert points.std(axis=0) == pytest.approx([1, 1, 1])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_recommendations_beat_popularity_baseline(spark, large_extract):
    purchased, holdout_pairs = split_purchases_at_cutoff(large_extract)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, product)
        for customer in purchased
        for product in islice(
            (product for product in ranking if product not in purchased[customer]), 10
        )
    }
    recommended = queries.product_recommendations(spark, large_extract)
    recommended_pairs = set(values(recommended, "customer_id", "product_id"))
    assert len(recommended_pairs) == len(baseline_pairs)
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


@pytest.mark.parametrize("buyers_per_item", [8, 1000])
def test_recommends_up_to_ten_unpurchased_products(spark, odd_extract, buyers_per_item):
    purchased, _ = split_purchases_at_cutoff(odd_extract)
    orders = open_shop(spark, odd_extract).latest_orders()
    cutoff = LOAD_DATES[-1] - timedelta(27)
    recs_by_customer = defaultdict(list)
    for row in sorted(
        recommend(orders, cutoff, buyers_per_item=buyers_per_item).collect()
    ):
        recs_by_customer[row.customer_id].append(row)
    assert set(recs_by_customer) <= set(purchased)
    for customer in purchased:
        candidates, recs = (
            set().union(*purchased.values()) - purchased[customer],
            recs_by_customer[customer],
        )
        assert len({row.product_id for row in recs} & candidates) == min(
            10, len(candidates)
        )
        assert [row.position for row in recs] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert recs == sorted(recs, key=lambda row: -row.score)


def test_splitting_popular_products_preserves_all_products_and_buyers(spark):
    buyer_counts = {f"P{i}": 1 + i % 9 for i in range(100)} | {"best seller": 60}
    pairs = [
        (f"C{7 * n + count}", product)
        for product, count in buyer_counts.items()
        for n in range(count)
    ]
    purchases = make_df(spark, "customer_id string, product_id string", pairs)
    product_factors = fit_product_factors(
        purchases, rank=4, buyers_per_item=2
    ).collect()
    assert {row.product_id: row.buyers for row in product_factors} == buyer_counts
    assert all(row.factors.norm(2) > 0 for row in product_factors)


def test_forecast_beats_category_mean_baseline(spark, large_extract):
    baseline = connect_duckdb(large_extract).sql(f"""
        SELECT product_category, sum(total_amount) / max(max(start - order_date)) OVER ()
        FROM ({statement("stg_orders")}), (SELECT max(load_date) - 13 AS start FROM raw_orders)
        WHERE order_date < start GROUP BY product_category
    """)
    means = dict(baseline.fetchall())
    forecasts = queries.category_gmv_forecast(spark, large_extract).collect()
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 14 * len(means)
    error = sum(abs(row.actual_gmv - row.forecast_gmv) for row in forecasts)
    assert error < sum(
        abs(row.actual_gmv - means[row.product_category]) for row in forecasts
    )


def test_forecast_is_finite_and_non_negative_on_sparse_dirty_data(spark, odd_extract):
    forecasts = values(
        queries.category_gmv_forecast(spark, odd_extract), "forecast_gmv"
    )
    assert forecasts and all(math.isfinite(gmv) and gmv >= 0 for gmv in forecasts)


def test_crawler_is_flagged_and_excluded_from_traffic_report(spark, tmp_path):
    def make_session(
        session_id: str, num_views: int, interval_seconds: int
    ) -> list[dict]:
        times = (
            march_timestamp(1) + timedelta(seconds=interval_seconds * i)
            for i in range(num_views)
        )
        return [
            view(
                f"{session_id}-{i}",
                1,
                f"{time:%T}",
                session_id=session_id,
                url=f"/page/{i}",
            )
            for i, time in enumerate(times)
        ]

    human_views = [
        row for i in range(90) for row in make_session(f"S{i}", 1 + i % 9, i)
    ]
    extract_dir = write_extract(
        tmp_path, raw_clickstream=human_views + make_session("crawler", 600, 1)
    )
    scores = queries.unusual_session_scores(spark, extract_dir)
    assert scores.count() == 91
    assert values(scores.filter("is_unusual"), "session_id") == ["crawler"]
    traffic = queries.traffic_without_crawlers(spark, extract_dir)
    assert values(traffic, "page_views", "sessions") == [(len(human_views), 90)]


@pytest.mark.parametrize(
    "query",
    [
        *SCORED_ROWS,
        queries.customer_segments,
        queries.product_recommendations,
        queries.category_gmv_forecast,
        queries.traffic_without_crawlers,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_extract, query):
    assert query(spark, empty_extract).collect() == []
