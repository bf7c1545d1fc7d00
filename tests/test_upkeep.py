"""Tests for publishing models to other sessions, customer erasure and page view retention."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    customer,
    make_df,
    land,
    march_date,
    order,
    make_product,
    values,
    view,
)
from tillhouse.cli import main
from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.jobs import marts
from tillhouse.jobs.erasure import erase_customers
from tillhouse.sources import rewrite


def test_erasure_recovers_from_failure_after_partition_truncation(
    spark, lake, tmp_path, monkeypatch
):
    land(lake, PRODUCTS, make_product("P1"))
    land(
        lake, CUSTOMERS, customer("C1", 1), customer("GONE-1", 1), customer("GONE-1", 2)
    )
    land(
        lake,
        ORDERS,
        order("O1", 1),
        order("O2", 1, customer_id="GONE-1"),
        order("O3", 2),
    )
    land(
        lake,
        CLICKSTREAM,
        view("E1", 1),
        view("E2", 2, customer_id=" gone-1", session_id=None),
    )
    root_args = ["--root", str(tmp_path / "lake")]
    for command in (
        ["run", "2026-03-01", "2026-03-02"],
        ["screen", "2026-03-02"],
        ["build"],
    ):
        main([*root_args, *command])
    unaffected_files = lake.silver(ORDERS).read({march_date(2)}).inputFiles()
    requests = make_df(spark, "customer_id string", [["Gone-1 "], [""], [None], ["C"]])

    def find_files_containing_customer() -> list[Path]:
        files = Path(root_args[1]).rglob("part-*.parquet")
        return [
            file for file in files if "gone" in str(pq.ParquetFile(file).read()).lower()
        ]

    def truncate_then_fail(df, path, partitions) -> None:
        folders = rewrite.collect_partition_folders(df, partitions)
        rewrite.truncate_partitions(spark, path, folders, df.schema, partitions)
        raise InterruptedError

    assert len(find_files_containing_customer()) >= 10
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewrite, "replace_partitions", truncate_then_fail)
        erase_customers(lake, requests)
    requests.write.parquet(str(tmp_path / "requests"))
    main([*root_args, "erase", str(tmp_path / "requests")])

    assert find_files_containing_customer() == []
    assert lake.silver(ORDERS).read({march_date(2)}).inputFiles() == unaffected_files
    models = marts.open_models(lake)
    for orders in (models["stg_orders"], models["fact_orders"]):
        assert values(orders, "customer_id", "total_amount") == [
            ("C1", 50),
            ("C1", 50),
            (None, 50),
        ]
    for name in ("stg_clickstream", "stg_customers", "dim_customers"):
        assert values(models[name], "customer_id") == ["C1"]
