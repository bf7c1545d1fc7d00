"""Tests for raw files, versioned tables, scratch space and object storage."""

from __future__ import annotations

import json
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.rows import (
    march_timestamp,
    customer,
    make_df,
    land,
    march_date,
    order,
    make_product,
    values,
    view,
)
from tillhouse.datasets import CLICKSTREAM, ORDERS
from tillhouse.jobs import queries
from tillhouse.jobs.compaction import compact
from tillhouse.session import run_concurrently, default_settings
from tillhouse.sources import scratch
from tillhouse.sources.object_store import ObjectStore
from tillhouse.sources.versioned import VersionedTable

DATED_SCHEMA = "id long, day date"


def test_reloading_day_overwrites_only_its_partition(lake):
    land(lake, ORDERS, order("O1", 1), order("O2", 2))
    land(lake, ORDERS, order("O3", 2))
    assert values(lake.bronze.read(ORDERS), "order_id") == ["O1", "O3"]
    [file] = lake.bronze.read(ORDERS, [march_date(2)]).inputFiles()
    assert "/orders/year=2026/month=03/day=02/" in file


def test_json_lines_include_null_fields(lake):
    land(lake, CLICKSTREAM, view("E1", 1, customer_id=None))
    [file] = Path(lake.bronze_root).rglob("*.json")
    assert list(json.loads(file.read_text())) == CLICKSTREAM.columns


def test_malformed_values_become_null_without_dropping_rows_in_split_file(spark, lake):
    # These malformed lines are synthetic test data.
    lines = [
        ",".join(ORDERS.columns),
        'O1,C1,P1,+2,"12,50",$18.00',
        "",
        "O2,C1,P1,3.0,1.5,4.5,PENDING,2026-03-01,surplus",
        "O3,C1,P1,4000000000",
        ",,,1",
    ]
    file_lines = [
        (7, line_no, line, march_date(1)) for line_no, line in enumerate(lines, start=1)
    ]
    lake.bronze.land_lines(
        ORDERS, make_df(spark, ORDERS.lines_schema, file_lines), lines_per_part=2
    )
    df = lake.bronze.read(ORDERS)
    assert len(df.inputFiles()) == 3
    assert values(df, "order_id", "quantity", "unit_price", "total_amount") == [
        ("O1", 2, None, None),
        ("O2", None, 1.5, 4.5),
        ("O3", None, None, None),
        (None, 1, None, None),
    ]


def test_missing_header_does_not_drop_rows(spark, lake):
    file_lines = [
        (1, 2, "O1", march_date(1)),
        (2, 1, "", march_date(1)),
        (2, 2, "O2", march_date(1)),
    ]
    lake.bronze.land_lines(ORDERS, make_df(spark, ORDERS.lines_schema, file_lines))
    assert values(lake.bronze.read(ORDERS), "order_id") == ["O1", "O2"]


def test_line_numbers_are_continuous_across_file_splits(spark, lake, tiny_slices):
    partition_dir = Path(lake.bronze_root, "clickstream/year=2026/month=03/day=01")
    partition_dir.mkdir(parents=True)
    for name in ("a", "b"):
        (partition_dir / name).write_text(
            "".join(f"{name}{i}\n" for i in range(1, 501))
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines = lake.bronze.read_lines(CLICKSTREAM).collect()
    assert len(lines) == 1000
    assert all(row.line == f"{Path(row.file).name}{row.line_no}" for row in lines)


def test_failed_update_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "day")
    assert table.append(
        make_df(spark, DATED_SCHEMA, [(1, march_date(1)), (2, None)])
    ) == {march_date(1), None}
    snapshot = table.read()
    with pytest.raises(PySparkException):
        table.replace_dates(
            {None}, snapshot.withColumn("id", raise_error("stop").cast("long"))
        )

    reopened = VersionedTable(spark, str(tmp_path), "day")
    assert values(reopened.read(), "id") == [1, 2]
    assert reopened.replace_dates(
        {None}, make_df(spark, DATED_SCHEMA, [(3, march_date(3))])
    ) == {None, march_date(3)}
    assert values(reopened.read(), "id") == [1, 3]
    assert values(reopened.read_added(), "id") == [3]
    assert values(snapshot, "id") == [1, 2]


def test_update_with_explicit_version_is_idempotent(spark, tmp_path):
    for _ in range(2):
        table = VersionedTable(spark, str(tmp_path), "day", version=0)
        assert table.append(make_df(spark, DATED_SCHEMA, [(1, march_date(1))])) == {
            march_date(1)
        }
    assert values(VersionedTable(spark, str(tmp_path), "day").read(), "id") == [1]


def test_compaction_targets_file_size_and_skips_compact_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "day")
    table.append(make_df(spark, DATED_SCHEMA, [(-1, march_date(1))]))
    for start in range(0, 4000, 1000):
        table.append(
            spark.range(start, start + 1000).withColumn("day", lit(None).cast("date"))
        )
    target_bytes = sum(table.file_sizes()[None]) * 2 // 3

    assert compact(table, target_bytes) == {None}
    assert {day: len(files) for day, files in table.file_sizes().items()} == {
        march_date(1): 1,
        None: 2,
    }
    assert values(table.read(), "id") == list(range(-1, 4000))
    assert len(table.superseded_folders()) == 4
    assert compact(table, target_bytes) == set()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        [df] = scratch.materialize_all(spark.range(3))
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_setting_persists_until_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    barrier = Barrier(2, timeout=60)

    def exit_first() -> None:
        with default_settings(spark, {key: "5"}):
            barrier.wait()
        barrier.wait()

    def exit_last() -> str:
        with default_settings(spark, {key: "5", "spark.sql.shuffle.partitions": "5"}):
            barrier.wait()
            barrier.wait()
            return spark.conf.get(key) + spark.conf.get("spark.sql.shuffle.partitions")

    assert run_concurrently(spark, exit_first, exit_last) == [None, "58"]
    assert spark.conf.get(key, None) is None


def test_object_store_loads_from_environment_and_redacts_credentials():
    assert ObjectStore.from_environment({}) is None
    # The endpoint and credentials are dummy test values.
    environment = {
        "TILLHOUSE_S3_ENDPOINT": "http://store.example.test:9000",
        "TILLHOUSE_S3_ACCESS_KEY": "made-up-user",
        "TILLHOUSE_SILVER_BUCKET": "clean",
    }
    with pytest.raises(ValueError):
        ObjectStore.from_environment(environment)

    store = ObjectStore.from_environment(
        environment | {"TILLHOUSE_S3_SECRET_KEY": "made-up-key"}
    )
    assert "made-up" not in repr(store)
    assert store.hadoop_settings().items() >= {
        ("fs.s3a.bucket.clean.endpoint", "http://store.example.test:9000"),
        ("fs.s3a.bucket.clean.secret.key", "made-up-key"),
        ("fs.s3a.bucket.raw.path.style.access", "true"),
        ("fs.s3a.bucket.raw.connection.ssl.enabled", "false"),
    }
