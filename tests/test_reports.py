"""Tests for reports against hand-computed results, covering boundaries, ties and nulls."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.extracts import write_extract
from tests.rows import march_timestamp, customer, march_date, order, make_product, view
from tillhouse.analytics import queries as reports
from tillhouse.incremental.queries import customer_snapshot_diff
from tillhouse.quality import queries as quality

DECEMBER = date(2025, 12, 1)
FEBRUARY = date(2026, 2, 1)
MARCH = march_date(1)
CATALOG = [
    make_product("P1"),
    make_product("P2", category="Toys"),
    make_product("P3", category="Tea"),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_extract(tmp_path, **tables)
    ).collect()


def make_session_views(session_id: str, *urls: str, **overrides) -> list[dict]:
    """Build one page view per URL, a minute apart, starting at noon on 1 March."""
    return [
        view(f"{session_id}-{n}", 1, f"12:0{n}:00", session_id=session_id, url=url)
        | overrides
        for n, url in enumerate(urls)
    ]


def test_foreign_key_check_requires_exact_match_and_ignores_nulls(run):
    long_prefix = "W" * 64
    actual = run(
        quality.check_relationships,
        raw_customers=[customer("C1", 9), customer(None, 9)],
        raw_products=[
            make_product("P1"),
            make_product(f"{long_prefix}a"),
            make_product(None),
        ],
        raw_orders=[
            order("O1", 1, customer_id="c1", product_id=f"{long_prefix}b"),
            order("O1", 2, customer_id="c1", product_id="P9"),
            order("O2", 1, customer_id=None, product_id=None),
        ],
        raw_clickstream=[view("E1", 1), view("E2", 1, customer_id=" C1")],
    )
    assert_same_rows(
        actual,
        [
            ("order_customer", "c1", 2),
            ("order_product", "P9", 1),
            ("event_customer", " C1", 1),
        ],
    )


def test_tied_categories_share_rank_and_nulls_form_own_groups(run):
    orders = [
        order("O1", 1),
        order("O1", 1, load_date=march_date(2)),
        order("O2", 1, product_id="P2", total_amount=100.0, status="CANCELLED"),
        order("O3", 1, product_id="P9", total_amount=99.99),
        order("O4", 1, product_id="P3", order_timestamp=None),
    ]
    assert_same_rows(
        run(reports.category_ranking, raw_orders=orders, raw_products=CATALOG),
        [
            (march_date(1), "Tools", 1, 100.0, 1),
            (march_date(1), "Toys", 1, 100.0, 1),
            (march_date(1), None, 1, 99.99, 2),
            (None, "Tea", 1, 50.0, 1),
        ],
    )


def test_cohort_retention_counts_calendar_months_across_year_boundary(run):
    orders = [
        order("O1", 1, order_timestamp="2025-12-31T23:59:59"),
        order("O2", 1, order_timestamp="2026-01-01T00:00:00"),
        order("O3", 1, order_timestamp="2025-12-01", customer_id="C2"),
        order("O4", 1, customer_id="C2"),
        order("O5", 31, customer_id="C2"),
        order("O6", 1, customer_id=None),
        order("O7", 1, customer_id="C3", order_timestamp=None),
    ]
    expected = [
        (DECEMBER, 0, 2, 2, 1.0),
        (DECEMBER, 1, 1, 2, 0.5),
        (DECEMBER, 3, 1, 2, 0.5),
    ]
    assert_same_rows(run(reports.cohort_retention, raw_orders=orders), expected)


def test_buyer_is_new_throughout_first_order_date_even_if_loaded_late(run):
    orders = [
        order("O1", 1, load_date=march_date(5)),
        order("O2", 1, "23:59:59", load_date=march_date(5)),
        order("O3", 2, "00:00:00"),
        order("O4", 2, customer_id="c1"),
        order("O5", 3, customer_id=None),
    ]
    expected = [(march_date(1), 1, 0, 0.0), (march_date(2), 1, 1, 0.5)]
    assert_same_rows(run(reports.repeat_buyers, raw_orders=orders), expected)


def test_revenue_cube_distinguishes_nulls_from_subtotals(run):
    orders = [
        order("O1", 1, status="REFUNDED", total_amount=20.0),
        order("O2", 2, "00:00:00"),
    ]
    actual = run(
        reports.revenue_cube, raw_orders=orders, raw_customers=[customer("C1", 2)]
    )
    by_tier = [
        (0, None, 1, 1, 20.0, 0.0, 20.0),
        (0, "Starter", 1, 1, 50.0, 50.0, 0.0),
        (1, None, 2, 1, 70.0, 50.0, 20.0),
    ]
    expected = [
        (grouping_id + tier_grouping_bit, month, None, *rest)
        for grouping_id, month in {0: MARCH, 2: MARCH, 4: None, 6: None}.items()
        for tier_grouping_bit, *rest in by_tier
    ]
    assert_same_rows(actual, expected)


def test_funnel_requires_ordered_steps_and_breaks_ties_by_event_id(run):
    tie_overrides = {"event_timestamp": "2026-03-01T12:00:00", "referral_source": None}
    views = [
        *make_session_views("whole", "/product/P1", "/", "/cart", "/cart", "/checkout"),
        *make_session_views("backwards", "/checkout", "/cart", "/product/P1"),
        *make_session_views("skips", "/product/P1", "/checkout", "/cart"),
        *make_session_views("idle", "/"),
        *make_session_views(
            "tied", "/product/P1", "/cart", "/checkout", **tie_overrides
        ),
    ]
    expected = [
        (march_date(1), "Search", 4, 3, 2, 1, 0.25),
        (march_date(1), None, 1, 1, 1, 1, 1.0),
    ]
    assert_same_rows(run(reports.conversion_funnel, raw_clickstream=views), expected)


def test_cart_is_not_abandoned_when_order_is_on_window_boundary(run):
    order_times = {
        "A": (1, "12:00"),
        "B": (2, "12:01"),
        "C": (1, "11:59:59"),
        "D": (2, "12:01:01"),
    }
    orders = [
        order(name, *time, customer_id=name) for name, time in order_times.items()
    ]
    views = [
        *(
            row
            for name in "ABC"
            for row in make_session_views(name, "/cart", "/cart", customer_id=name)
        ),
        *make_session_views("D", "/cart", "/cart", "/checkout", customer_id="D"),
        *make_session_views("guest", "/cart", customer_id=None),
    ]
    expected = [
        (
            name,
            name,
            march_timestamp(1, "12:00"),
            march_timestamp(1, "12:01"),
            2,
            name == "D",
        )
        for name in "CD"
    ]
    actual = run(reports.abandoned_carts, raw_clickstream=views, raw_orders=orders)
    assert_same_rows(actual, expected)


def test_tier_duration_spans_null_and_unchanged_snapshots(run):
    tiers = {1: "Starter", 2: None, 3: " Starter ", 5: "Elite", 6: "elite"}
    snapshots = [customer("C1", *day_and_tier) for day_and_tier in tiers.items()]
    snapshots += [
        customer("C2", 4),
        customer("C2", 5, "Elite"),
        customer("C2", 6, updated_at=None),
    ]
    expected = [
        (MARCH, "Starter", "Elite", 2, 2, 2.5),
        (MARCH, "Elite", "elite", 1, 1, 1.0),
    ]
    assert_same_rows(run(reports.tier_migration, raw_customers=snapshots), expected)


def test_snapshot_diff_compares_consecutive_loads(run):
    snapshots = [
        customer("C1", 1, city=None),
        customer("C1", 4, " Starter", city=None),
        customer("C1", 5, "Elite"),
        customer("C2", 1, "Select"),
        customer("C2", 5),
        customer(None, 4),
    ]
    actual = run(customer_snapshot_diff, raw_customers=snapshots)
    assert_same_rows(
        [(*row[:4], row.customer_tier) for row in actual],
        [
            (march_date(1), "C1", "insert", None, "Starter"),
            (march_date(1), "C2", "insert", None, "Select"),
            (march_date(4), "C2", "delete", None, "Select"),
            (march_date(5), "C1", "update", "customer_tier,city", "Elite"),
            (march_date(5), "C2", "insert", None, "Starter"),
        ],
    )


def test_revenue_bridge_rounds_half_cent_once_and_reconciles(run):
    february = {"order_timestamp": "2026-02-28T23:59:59"}
    orders = [
        order("O1", 1, quantity=2, total_amount=10.01, **february),
        order("O2", 1, product_id="P2", total_amount=7.0, **february),
        order("O3", 1, "00:00:00", quantity=3, total_amount=18.0),
        order("O4", 1, product_id=None, total_amount=4.0),
        order("O5", 1, quantity=0),
    ]
    assert_same_rows(
        run(reports.revenue_bridge, raw_orders=orders),
        [
            (FEBRUARY, None, 0.0, 0.0, 0.0, 17.01, 0.0, 17.01),
            (MARCH, None, 17.01, 5.01, 2.98, 4.0, -7.0, 22.0),
        ],
    )


def test_value_drift_uses_previous_seven_days_as_baseline(run):
    statuses_by_day = {1: ["OLD"], 2: ["A", None], 9: ["A", "A", "A", "OLD"]}
    orders = [
        order("O", day, status=status)
        for day, statuses in statuses_by_day.items()
        for status in statuses
    ]
    actual = run(quality.load_value_drift, raw_orders=orders)
    expected = [
        (march_date(1), 1, 0, 1, None),
        (march_date(2), 2, 1, 2, 1.0),
        (march_date(9), 4, 2, 1, 0.5),
    ]
    assert_same_rows(actual, [("orders", "status", *row) for row in expected])


def test_schema_drift_handles_escapes_duplicate_keys_and_all_json_types(run):
    # These lines are synthetic test data.
    lines = [
        (1, '{"device": "7", "n": 1e400}'),
        (2, '{"device": "Phone", "d\\u0065vice": 7, "n": [1], "N": {"device": null}}'),
        (2, '{"device": null, "n": true, "N": null}'),
        (2, "{}"),
        (2, '{"device": "Slate"}'),
        (2, '{"device": false} junk'),
    ]
    file_lines = [
        {"file_id": day, "line_no": line_no, "line": line, "load_date": march_date(day)}
        for line_no, (day, line) in enumerate(lines, start=1)
    ]
    actual = run(quality.detect_schema_drift, clickstream_file_lines=file_lines)
    assert_same_rows(
        [row for row in actual if row.field_name in ("device", "n", "N")],
        [
            (march_date(1), "device", "string", 1, 1.0, "ok", march_date(1)),
            (march_date(1), "n", "number", 1, 1.0, "undeclared", march_date(1)),
            (march_date(2), "device", "string", 1, 0.25, "ok", march_date(1)),
            (march_date(2), "device", "number", 1, 0.25, "retyped", march_date(2)),
            (march_date(2), "device", "null", 1, 0.25, "ok", march_date(2)),
            (march_date(2), "device", "absent", 1, 0.25, "missing", march_date(2)),
            (march_date(2), "n", "array", 1, 0.25, "undeclared", march_date(2)),
            (march_date(2), "n", "boolean", 1, 0.25, "undeclared", march_date(2)),
            (march_date(2), "N", "object", 1, 0.25, "undeclared", march_date(2)),
            (march_date(2), "N", "null", 1, 0.25, "undeclared", march_date(2)),
        ],
    )
