"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from tests.rows import march_timestamp, make_df, march_date
from tillhouse.dates import DateRange, parse_day
from tillhouse.functions import keys, money, pages, text, times
from tillhouse.functions.lines import with_json_cells
from tillhouse.session import default_settings

MONEY_SQL = money.money_sql("x")


def assert_maps(spark, expression, expected: dict, input_type: str = "string") -> None:
    """Assert that the expression over column `x` maps each key of `expected` to its value."""
    df = make_df(spark, f"x {input_type}", [[value] for value in expected])
    assert [row[0] for row in df.select(expression).collect()] == list(
        expected.values()
    )


def test_parse_time_ignores_timezone_suffix(spark):
    expected = {
        "2026-03-08T02:30:00": march_timestamp(8, "02:30"),
        "2026-03-08 17:42:10.250": march_timestamp(8, "17:42:10.250"),
        "2026-03-08T23:59:59Z": march_timestamp(8, "23:59:59"),
        "2026-03-20T10:00:00+02:00": march_timestamp(20, "10:00"),
        "  2026-03-08T01:00:00 ": march_timestamp(8, "01:00"),
        "2026-03-08T17:42": march_timestamp(8, "17:42"),
        "2026-03-08T17:42Z": march_timestamp(8, "17:42"),
        "2026-03-08T17:42+02:00": march_timestamp(8, "17:42"),
        "2026-03-08 17:42-0530 ": march_timestamp(8, "17:42"),
        "2026-03-08": march_timestamp(8),
        "0999-01-01": datetime(999, 1, 1),
    }
    assert_maps(spark, times.parse_time("x"), expected)


def test_parse_time_returns_null_for_invalid_input(spark):
    unparseable = [
        None,
        "",
        "n/a",
        "08/03/2026 17:42",
        "2026-02-30T10:00:00",
        "0000-00-00",
    ]
    incomplete_dates = ["202603", "2026-03", "2026-03-", "0000-01-01", "12:30:00"]
    assert_maps(
        spark, times.parse_time("x"), dict.fromkeys(unparseable + incomplete_dates)
    )


def test_is_in_dates_is_null_safe(spark):
    expected = {march_date(1): True, None: True, march_date(2): False}
    assert_maps(spark, times.is_in_dates("x", {march_date(1), None}), expected, "date")
    assert_maps(
        spark, times.is_in_dates("x", ()), dict.fromkeys(expected, False), "date"
    )


def test_money_rounds_shortest_decimal_form_half_away_from_zero(spark):
    rounded = {99.995: "100.00", 1.005: "1.01", -1.005: "-1.01", 0.004: "0.00"}
    expected = {
        amount: Decimal(rounded_amount) for amount, rounded_amount in rounded.items()
    }
    null_cases = dict.fromkeys([None, math.nan, math.inf, -math.inf])
    assert_maps(spark, expr(MONEY_SQL), expected | null_cases, "double")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_raises_on_decimal_overflow(spark, ansi):
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark, expr(MONEY_SQL), {99_999_999.99: Decimal("99999999.99")}, "double"
        )
        with pytest.raises(PySparkException, match="does not fit"):
            make_df(spark, "x double", [[1e8]]).selectExpr(MONEY_SQL).collect()


def test_mean_money_avoids_double_rounding(spark):
    amount = when(col("id") < 10_000, 1.01).otherwise(1.0).cast(money.MONEY)
    amounts_df = spark.range(20_001).select(amount.alias("x"))
    assert amounts_df.agg(money.mean_money("x")).first()[0] == Decimal("1.00")


def test_page_type_uses_first_matching_rule_and_is_case_sensitive(spark):
    expected = {
        "/cart/checkout": "conversion",
        "/product/cartridge": "cart",
        "/search?q=product": "product_view",
        "/Checkout": "browse",
        "": "browse",
        None: "browse",
    }
    assert_maps(spark, pages.page_type("x"), expected)


def test_extracts_path_product_and_search_term_from_url(spark):
    assert_maps(
        spark,
        pages.page_path("x"),
        {"/a?b#c": "/a", "/a#b?c": "/a", "?a": "", None: None},
    )
    products = {
        "/product/P1/photos": "P1",
        "/product/P1#x": "P1",
        "/product/?x": None,
        "/P": None,
    }
    assert_maps(spark, pages.viewed_product("x"), products)
    terms = {
        "/search?q=Green+Tea": "green tea",
        "/search?faq=1&q=caf%C3%A9&page=2": "café",
        "/search?q=100%+wool": "100% wool",
        "/search?q=+": None,
        "/shop?q=tea": None,
    }
    assert_maps(spark, pages.search_term("x"), terms)


def test_text_truncates_by_code_point_and_trims_only_spaces(spark):
    assert_maps(
        spark, text.fit("x", 2), {"\U0001f600éa": "\U0001f600é", " ": " ", None: None}
    )
    status = expr(text.status_sql("x"))
    assert_maps(spark, status, {" pending ": "PENDING", "lost\t": "LOST\t"})
    assert_maps(
        spark, expr(text.email_sql("x")), {" ÉVA@X.TEST ": "éva@x.test", "  ": ""}
    )


def test_version_key_hashes_timestamp_without_trailing_zeros(spark):
    hash_inputs = {
        march_timestamp(1): "C1_2026-03-01 00:00:00",
        march_timestamp(1, "10:00:00.250"): "C1_2026-03-01 10:00:00.25",
        None: "C1_",
    }
    versions_df = make_df(
        spark, "id string, start timestamp_ntz", [("C1", time) for time in hash_inputs]
    )
    actual = [
        row[0] for row in versions_df.select(keys.version_key("id", "start")).collect()
    ]
    assert actual == [
        md5(content.encode()).hexdigest() for content in hash_inputs.values()
    ]


def test_json_parsing_requires_exactly_one_object_per_line(spark):
    # The malformed lines are synthetic test data.
    expected = {
        '{"b": "\\u00e9\\"", "a": "", "other": {"a": [1]}}': ("", 'é"'),
        ' {"A": "x", "b": null} ': (None, None),
        '{"a": 1.50, "b": true}': ("1.50", "true"),
        '{"a": "\\"b\\": 2,", "b": -1e3}': ('"b": 2,', "-1e3"),
        '{"a":1e400,"b" : -0}': ("1e400", "-0"),
        '{"a":"x"},{}]junk': None,
        '{"a":"x"},{"_end":"guess"}]': None,
        '{"a": "x", "b": "y': None,
        '{"a": "x"} trailing': None,
        '{"a": "x"}{"a": "y"}': None,
        '{"a": "x"},{"a": "y"}': None,
        '[{"a": "x"}]': None,
        "{'a': 'x'}": None,
        "null": None,
        "7": None,
    }
    lines_df = make_df(spark, "line string", [[line] for line in expected])
    parsed_df = with_json_cells(lines_df, StructType.fromDDL("a string, b string"))
    assert dict(parsed_df.collect()) == expected


@pytest.mark.parametrize(
    "day", ["2026-3-1", "20260301", "2026-02-30", "01/03/2026", "", march_timestamp(1)]
)
def test_parse_day_rejects_malformed_input(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_date_range_bounds_are_inclusive():
    days = DateRange.of("2026-03-01", march_date(3))
    assert list(days) == [march_date(1), march_date(2), march_date(3)]
    assert (
        days
        == DateRange.ending(march_date(3), 3)
        == DateRange.spanning([march_date(3), None, march_date(1)])
    )
    assert None not in days and march_date(4) not in days
    with pytest.raises(ValueError):
        DateRange.of(march_date(2), march_date(1))
