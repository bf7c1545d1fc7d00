"""Tests for data quality checks, the pre-publish quality gate and quarantining."""

from __future__ import annotations

import pytest

from tests.rows import (
    march_timestamp,
    make_df,
    march_date,
    order,
    make_product,
    raw,
    values,
)
from tillhouse.datasets import DAILY_DATASETS, ORDERS, PRODUCTS
from tillhouse.plans import silver, staging
from tillhouse.quality import checks
from tillhouse.quality.orders import publish_checked_loads
from tillhouse.quality.quarantine import find_rejected_orders, validate_and_write_lines
from tillhouse.sources.extracts import Extract


def test_all_model_checks_run_despite_failures(spark):
    rows = [
        ("a", "ok", 1),
        ("a", "bad", 0),
        ("a", "bad", None),
        (None, None, 9),
        (None, "", 1),
    ]
    report = checks.run_checks(
        {"sales": make_df(spark, "id string, status string, amount int", rows)},
        [
            checks.unique("sales", "id"),
            checks.not_null("sales", "id"),
            checks.accepted_values("sales", "status", ["ok"]),
            checks.positive_amount("sales", "amount"),
            checks.Check("sales", "amount", "at_most_ten", lambda amount: amount > 10),
        ],
    )
    assert {result.check_name: result.failures for result in report.results} == {
        "unique": 1,
        "not_null": 2,
        "accepted_values": 2,
        "positive_amount": 2,
        "at_most_ten": 0,
    }
    assert len(report.failed) == 4 and not report.passed


def test_detects_scd2_gaps_overlaps_and_missing_current_rows(spark):
    first_version_ends = {"sound": 3, "gap": 2, "overlap": 4}
    versions = [
        (key, march_timestamp(1), march_timestamp(end), False)
        for key, end in first_version_ends.items()
    ]
    versions += [
        (key, march_timestamp(3), march_timestamp(31), True)
        for key in first_version_ends
    ]
    schema = "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    history = make_df(
        spark,
        schema,
        [*versions, ("closed", march_timestamp(1), march_timestamp(2), False)],
    )
    assert sorted(checks.find_scd2_violations(history, "key").collect()) == [
        ("closed", 0, 0, 0),
        ("gap", 1, 0, 1),
        ("overlap", 0, 1, 1),
    ]


def test_held_load_does_not_block_others_and_is_published_once_corrected(
    spark, tmp_path
):
    catalog = make_df(spark, PRODUCTS.schema, [make_product("P1")])

    def publish(invalid_counts_by_day: dict[int, int]) -> list:
        orders = [
            order(f"O{i}", day, status="LOST" if i < invalid_count else None)
            for day, invalid_count in invalid_counts_by_day.items()
            for i in range(100)
        ]
        cleaned = silver.silver_orders(raw(spark, ORDERS, *orders), catalog)
        decisions = publish_checked_loads(
            staging.stg_orders(cleaned, ["load_date"]), str(tmp_path)
        )
        return values(decisions, "load_date", "published", "published_rows")

    assert publish({1: 3, 2: 4}) == [
        (march_date(1), True, 100),
        (march_date(2), False, 0),
    ]
    assert spark.read.parquet(str(tmp_path / "held")).count() == 100
    assert publish({1: 50, 2: 0}) == [
        (march_date(1), False, 100),
        (march_date(2), True, 100),
    ]
    assert set(values(spark.read.parquet(str(tmp_path / "held")), "load_date")) == {
        march_date(1)
    }


@pytest.mark.parametrize("dataset", DAILY_DATASETS, ids=lambda dataset: dataset.name)
def test_each_data_line_is_either_accepted_or_quarantined(
    spark, odd_extract, tmp_path, dataset
):
    lines = Extract(spark, odd_extract).read_lines(dataset)
    accepted, quarantined = (
        values(df, "file_id", "line_no")
        for df in validate_and_write_lines(lines, dataset, str(tmp_path))
    )
    first_data_line = 2 if dataset.file_format == "csv" else 1
    expected = [
        row[:2]
        for row in lines.collect()
        if row.line.strip() and row[1] >= first_data_line
    ]
    assert (
        accepted and quarantined and sorted(accepted + quarantined) == sorted(expected)
    )


def test_rejected_orders_report_first_matching_reason(spark):
    reversal = order("reversed", 1, "13:00:00", total_amount=-50.0)
    rows = [
        *[order("copied", 1)] * 3,
        order("reversed", 1),
        reversal,
        *[order(None, 1)] * 2,
    ]
    assert values(
        find_rejected_orders(raw(spark, ORDERS, *rows)), "order_id", "reason"
    ) == [
        ("copied", "duplicate"),
        ("copied", "duplicate"),
        ("reversed", "bad_amount"),
        ("reversed", "duplicate"),
        (None, "null_id"),
        (None, "null_id"),
    ]
