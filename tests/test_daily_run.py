"""Test batch jobs from raw files to validated marts, including retries, corrections and backfills."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.extracts import write_extract
from tests.rows import (
    march_timestamp,
    customer,
    land,
    march_date,
    order,
    make_product,
    values,
    view,
)
from tillhouse.datasets import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.jobs.daily import DailyRun, run_day
from tillhouse.operators.frames import to_client_types
from tillhouse.plans import metrics, queries
from tillhouse.sources.lake import Lake

UNKNOWN_CUSTOMER_SK = "696b031073e74bf2cb98e5ef201d4aa3"
C1_FIRST = "0562f698f33836ae15d0b85efd9b73f3"
C1_SECOND = "bf082c932c148d755c8791de453ec550"
C2_FIRST = "2ecbac08178312e2b7a53091dbb7e307"
C2_SECOND = "bf3d938b87bb2c65026c67948ccd5ae4"
OPEN_VALID_TO = "9999-12-31 23:59:59"


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory) -> DailyRun:
    """Run the pipeline on ten days of sample data. The expected marts below were computed by hand."""
    lake = Lake.under(spark, str(tmp_path_factory.mktemp("example")))
    kite_fields = {"product_id": "P2", "unit_price": 25.01}
    land(
        lake,
        PRODUCTS,
        make_product("P1"),
        make_product("P2", name="Kite"),
        make_product("P3", name="Lamp"),
    )
    land(
        lake,
        CUSTOMERS,
        customer("C1", 1),
        *[customer("C1", 3, "Elite")] * 2,
        customer("C2", 2),
        customer("C2", 3),
    )
    land(
        lake,
        ORDERS,
        order("O1", 1, total_amount=100.0),
        order(
            "O2",
            1,
            customer_id="C2",
            total_amount=25.01,
            status=" pending ",
            **kite_fields,
        ),
        order("O3", 2, "23:59:59"),
        order("O4", 3, "00:00:00", total_amount=150.0, status="CANCELLED"),
        order("O5", 4, customer_id="C9", product_id="P9", total_amount=10.0),
        order(
            "O6",
            5,
            customer_id="C2",
            total_amount=50.02,
            status="REFUNDED",
            **kite_fields,
        ),
        order("O7", 6, customer_id="C2", total_amount=100.0, status="SHIPPED"),
        order("O8", 7, total_amount=25.01, load_date=march_date(10), **kite_fields),
        order("O9", 10, total_amount=200.0),
        order("O10", 10, total_amount=0.0),
        order("O11", 10, "08:00:00"),
        order("O11", 10, "09:00:00", total_amount=-50.0),
    )
    return run_day(lake, "2026-03-01", "2026-03-10")


def test_each_snapshot_creates_new_customer_version(worked_example):
    versions = to_client_types(worked_example.models["dim_customers"])
    assert values(versions, "customer_id", "valid_from", "valid_to", "customer_sk") == [
        ("C1", march_timestamp(1), str(march_timestamp(3)), C1_FIRST),
        ("C1", march_timestamp(3), OPEN_VALID_TO, C1_SECOND),
        ("C2", march_timestamp(2), str(march_timestamp(3)), C2_FIRST),
        ("C2", march_timestamp(3), OPEN_VALID_TO, C2_SECOND),
    ]


def test_valid_orders_join_customer_version_effective_at_order_time(worked_example):
    assert values(worked_example.models["fact_orders"], "order_id", "customer_sk") == [
        ("O1", C1_FIRST),
        ("O2", UNKNOWN_CUSTOMER_SK),
        ("O3", C1_FIRST),
        ("O4", C1_SECOND),
        ("O5", UNKNOWN_CUSTOMER_SK),
        ("O6", C2_SECOND),
        ("O7", C2_SECOND),
        ("O8", C1_SECOND),
        ("O9", C1_SECOND),
    ]


def test_product_dimension_contains_only_ordered_products(worked_example):
    products = worked_example.models["dim_products"]
    assert values(products, "product_id", "product_name", "product_sk") == [
        ("P1", "Hammer", "5f2b9323c39ee3c861a7b382d205c3d3"),
        ("P2", "Kite", "5890595e16cbebb8866e1842e4bd6ec7"),
        ("P9", None, "b82e4eec0372b66f43e88ef342318733"),
    ]


def test_daily_metrics_sort_by_date_descending_and_skip_missing_dates(worked_example):
    daily_df = metrics.sort_by_date_desc(worked_example.models["fct_daily_metrics"])
    assert to_client_types(daily_df).collect() == [
        (
            march_date(10),
            1,
            1,
            200.00,
            200.00,
            1,
            200.00,
            585.03,
            710.04,
            25.01,
            699.68,
        ),
        (march_date(7), 1, 1, 25.01, 25.01, 0, 25.01, 510.04, 510.04, 100.00, -74.99),
        (march_date(6), 1, 1, 100.00, 100.00, 1, 0.00, 485.03, 485.03, 50.02, 99.92),
        (march_date(5), 1, 1, 50.02, 50.02, 0, 0.00, 385.03, 385.03, 10.00, 400.20),
        (march_date(4), 1, 1, 10.00, 10.00, 0, 10.00, 335.01, 335.01, 150.00, -93.33),
        (march_date(3), 1, 1, 150.00, 150.00, 1, 0.00, 325.01, 325.01, 50.00, 200.00),
        (march_date(2), 1, 1, 50.00, 50.00, 0, 50.00, 175.01, 175.01, 125.01, -60.00),
        (march_date(1), 2, 2, 125.01, 62.51, 1, 100.00, 125.01, 125.01, None, None),
    ]


def test_daily_metrics_query_sorts_null_dates_first(spark, tmp_path):
    orders = [order("O1", 1), order("O2", 2, order_timestamp="n/a"), order("O3", 3)]
    daily_df = queries.fct_daily_metrics(
        spark, write_extract(tmp_path, raw_orders=orders)
    )
    assert [(row.order_date, row.cumulative_gmv) for row in daily_df.collect()] == [
        (None, 150),
        (march_date(3), 100),
        (march_date(1), 50),
    ]


def test_rolling_sum_supports_calendar_day_window(worked_example):
    totals_df = metrics.daily_totals(worked_example.models["fact_orders"])
    daily_df = to_client_types(metrics.with_trends(totals_df, calendar_week=True))
    assert values(daily_df, "order_date", "rolling_7d_gmv")[-1] == (
        march_date(10),
        385.03,
    )


def test_failed_checks_are_reported_without_blocking_marts(worked_example):
    checks = worked_example.checks
    assert len(checks.results) == 26 and not checks.passed
    assert [result[:4] for result in checks.failed] == [
        ("dim_products", "product_category", "not_null", 1),
        ("stg_orders", "status", "accepted_values", 1),
    ]


def test_run_fails_fast_on_invalid_date_or_missing_input(lake):
    with pytest.raises(ValueError):
        run_day(lake, "1 March")
    with pytest.raises(FileNotFoundError):
        run_day(lake, march_date(1))
    land(lake, ORDERS, order("O1", 1))
    with pytest.raises(AnalysisException, match="products"):
        run_day(lake, march_date(1))
    assert not lake.is_loaded() and not Path(lake.marts_root).exists()


def test_failed_run_succeeds_on_rerun_with_corrected_input(spark, lake):
    lake = replace(lake, database="shop")
    land(lake, PRODUCTS, make_product("P1"))
    land(lake, ORDERS, order("O1", 1), order("O2", 2, total_amount=1e9))
    assert run_day(lake, march_date(1)).checks.passed
    with pytest.raises(PySparkException, match="does not fit"):
        run_day(lake, march_date(2))
    assert values(spark.table("shop.fact_orders"), "order_id") == ["O1"]

    land(lake, ORDERS, order("O2", 2))
    assert run_day(lake, march_date(2)).checks.passed
    assert values(spark.newSession().table("shop.fact_orders"), "order_id") == [
        "O1",
        "O2",
    ]
