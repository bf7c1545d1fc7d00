"""End-to-end CLI tests, from landing an extract to generating reports."""

from __future__ import annotations

import pytest

from tests.extracts import write_extract
from tests.rows import customer, march_date, order, make_product, values, view
from tillhouse.cli import EXIT_CHECKS_FAILED, main
from tillhouse.datasets import ORDERS, PRODUCTS
from tillhouse.incremental.daily import merged_table
from tillhouse.sources.lake import Lake


@pytest.fixture
def extract(tmp_path) -> str:
    """Write valid tables for day 1 and a file with two deliberately invalid records for day 2."""
    order_lines = [
        ",".join(ORDERS.columns),
        "O2,C1,P1,1,50,50,LOST,2026-03-02T10:00:00",
        "O3,C1",
    ]
    product_lines = [",".join(PRODUCTS.columns), "P1,Hammer,Tools,50"]
    return write_extract(
        tmp_path,
        raw_orders=[order("O1", 1)],
        raw_customers=[customer("C1", 1)],
        raw_clickstream=[view("E1", 1)],
        raw_products=[make_product("P1")],
        product_file_lines=[
            {"line_no": n, "line": line} for n, line in enumerate(product_lines, 1)
        ],
        order_file_lines=[
            {"file_id": 1, "load_date": march_date(2), "line_no": line_no, "line": line}
            for line_no, line in enumerate(order_lines, start=1)
        ],
    )


@pytest.fixture
def tillhouse(spark, tmp_path):
    return lambda *arguments: main(["--root", str(tmp_path / "lake"), *arguments])


def test_daily_run_exit_code_reflects_check_results(tillhouse, extract, capsys):
    assert tillhouse("land", extract) == 0
    assert tillhouse("run", "2026-03-01") == 0

    for step in (["land", extract, "--lines"], ["load", "2026-03-02"], ["build"]):
        assert tillhouse(*step) == 0
    assert tillhouse("check") == EXIT_CHECKS_FAILED
    assert capsys.readouterr().out == "stg_orders.status: accepted_values (1)\n"

    tillhouse("sql", "SELECT max(cumulative_gmv) FROM fct_daily_metrics")
    assert "100.00" in capsys.readouterr().out

    runs_sql = "SELECT checked_at, sum(failures) AS failures FROM check_results GROUP BY checked_at"
    tillhouse(
        "sql", f"SELECT sort_array(collect_list(struct(*))).failures FROM ({runs_sql})"
    )
    assert "[0, 1]" in capsys.readouterr().out


def test_report_reads_from_silver_or_merged_tables(spark, tillhouse, extract, tmp_path):
    def run_report(name: str, *options: str) -> list:
        tillhouse(
            "report",
            "last_touch_attribution",
            "--output",
            str(tmp_path / name),
            *options,
        )
        return values(
            spark.read.parquet(str(tmp_path / name)), "order_id", "referral_source"
        )

    tillhouse("land", extract)
    with pytest.raises(FileNotFoundError):
        run_report("unloaded")
    for command in ("load", "merge"):
        tillhouse(command, "2026-03-01")
    assert (
        run_report("silver") == run_report("merged", "--merged") == [("O1", "Search")]
    )
    assert run_report("later", "--dates", "2026-03-02", "2026-03-31") == []


def test_report_as_of_returns_point_in_time_results(
    spark, tillhouse, extract, tmp_path
):
    tillhouse("land", extract)
    tillhouse("land", extract, "--lines")
    tillhouse("load", "2026-03-01", "2026-03-02")
    for day, expected_ids in {"2026-03-01": ["O1"], "2026-03-02": ["O1", "O2"]}.items():
        tillhouse(
            "report", "stg_orders", "--as-of", day, "--output", str(tmp_path / day)
        )
        assert (
            values(spark.read.parquet(str(tmp_path / day)), "order_id") == expected_ids
        )


def test_audit_detects_day_loaded_but_not_merged(tillhouse, extract, capsys):
    tillhouse("land", extract)
    tillhouse("land", extract, "--lines")
    tillhouse("load", "2026-03-01", "2026-03-02")
    tillhouse("merge", "2026-03-01")
    assert tillhouse("audit") == EXIT_CHECKS_FAILED
    assert capsys.readouterr().out.splitlines() == [
        f"{table}.matches: equals_rebuild (1)"
        for table in ("daily_metrics", "order_facts", "orders")
    ]


def test_screen_quarantines_malformed_record_with_file_and_line(
    spark, tillhouse, extract, lake: Lake
):
    tillhouse("land", extract, "--lines")
    tillhouse("screen", "2026-03-02")
    [bad_record] = spark.read.parquet(
        lake.mart_path("screened/quarantine/orders_lines")
    ).collect()
    assert (bad_record.line_no, bad_record.reason, bad_record.line) == (
        3,
        "malformed",
        "O3,C1",
    )
    assert "/orders/year=2026/month=03/day=02/" in bad_record.file
    rejected_df = spark.read.parquet(lake.mart_path("screened/quarantine/orders"))
    assert values(rejected_df, "order_id", "reason") == [("O3", "bad_amount")]


def test_quality_gate_blocks_day_with_invalid_data(
    spark, tillhouse, extract, lake: Lake
):
    tillhouse("land", extract)
    tillhouse("land", extract, "--lines")
    for command in ("load", "gate"):
        tillhouse(command, "2026-03-01", "2026-03-02")
    for table, expected_ids in {"published": ["O1"], "held": ["O2"]}.items():
        stored_df = spark.read.parquet(lake.mart_path(f"gated_orders/{table}"))
        assert values(stored_df, "order_id") == expected_ids


def test_lists_paths_superseded_by_merge(tillhouse, extract, lake: Lake, capsys):
    tillhouse("land", extract)
    for _ in range(2):
        tillhouse("merge", "2026-03-01")
    tillhouse("compact")
    tillhouse("superseded")
    assert "/merged/orders/data/update=v1-" in capsys.readouterr().out
    assert values(merged_table(lake, "orders").read(), "order_id") == ["O1"]


@pytest.mark.parametrize(
    "arguments",
    [["build"], ["--root", "x", "run", "03/01/2026"], ["--root", "x", "report", "y"]],
)
def test_rejects_invalid_arguments(arguments, monkeypatch):
    monkeypatch.delenv("TILLHOUSE_S3_ENDPOINT", raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
