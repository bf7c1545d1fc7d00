"""Erase customers' personal data on request while preserving the shop's order totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_extract_all,
    substring,
    translate,
    trim,
    when,
)

from tillhouse.datasets import DAILY_DATASETS, ORDERS
from tillhouse.functions.keys import key_or_unknown
from tillhouse.functions.text import ID_WIDTH, is_blank
from tillhouse.quality import quarantine
from tillhouse.session import map_concurrently
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.rewrite import rewrite_partitions
from tillhouse.sources.scratch import materialize, scratch_scope

# A step takes a table's rows and the ids of the data subjects to erase (column `_subject`).
ErasureStep = Callable[[DataFrame, DataFrame], DataFrame]


def erase_customers(lake: Lake, requests: DataFrame) -> None:
    """Erase each requested `customer_id` from silver, the star schema and the validation outputs.

    Ids are trimmed, truncated to the warehouse column width and matched ignoring ASCII case. Null
    and blank ids match nothing. Orders are reassigned to the unknown customer; profiles, page views
    and quarantined lines that contain the id are deleted. Only partitions with a match are
    rewritten, in every retained build of a mart.

    If the job is interrupted, rerun it before any other job. Raw files, the warehouse,
    quality-gated orders and the merge and streaming tables are not covered, and reloading a day
    restores its erased rows.
    """
    with scratch_scope(lake.spark):
        subjects = requests.select(
            _normalize_subject_id("customer_id").alias("_subject")
        )
        subjects = materialize(subjects.filter(~is_blank("_subject")).distinct())

        def erase_from_target(named_target: tuple[str, _ErasureTarget]) -> None:
            name, target = named_target
            rewrite_partitions(
                lake.spark,
                target.path,
                target.partitions,
                affected=lambda rows: target.find(rows, subjects),
                revised=lambda rows: target.erase(rows, subjects),
                staging_path=lake.mart_path(f"erasing/{name}"),
            )

        map_concurrently(
            lake.spark, erase_from_target, _get_erasure_targets(lake).items()
        )


def _normalize_subject_id(id_column: str) -> Column:
    truncated = substring(trim(id_column), 1, ID_WIDTH)
    return translate(truncated, ascii_uppercase, ascii_lowercase)


def _join_subjects(
    rows: DataFrame, subjects: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return rows.join(
        subjects, _normalize_subject_id("customer_id") == col("_subject"), how
    )


def _drop_subject_rows(rows: DataFrame, subjects: DataFrame) -> DataFrame:
    return _join_subjects(rows, subjects, "left_anti")


def _anonymize_orders(orders: DataFrame, subjects: DataFrame) -> DataFrame:
    is_unmatched = col("_subject").isNull()
    masked_columns = {"customer_id": when(is_unmatched, col("customer_id"))}
    if "customer_sk" in orders.columns:
        masked_columns["customer_sk"] = key_or_unknown(
            when(is_unmatched, col("customer_sk"))
        )
    return _join_subjects(orders, subjects, "left").withColumns(masked_columns)


def _find_subject_lines(lines: DataFrame, subjects: DataFrame) -> DataFrame:
    """Match every id-like token to `subjects`, since malformed lines have no reliable fields."""
    tokens = regexp_extract_all("line", lit("[A-Za-z0-9-]+"), 0)
    return _join_subjects(lines.withColumn("customer_id", explode(tokens)), subjects)


def _drop_subject_lines(lines: DataFrame, subjects: DataFrame) -> DataFrame:
    return lines.join(
        _find_subject_lines(lines, subjects).select("line").distinct(),
        "line",
        "left_anti",
    )


class _ErasureTarget(NamedTuple):
    """A table containing personal data, with the steps that find and erase that data."""

    path: str
    partitions: Sequence[str]
    erase: ErasureStep
    find: ErasureStep = _join_subjects


def _get_erasure_targets(lake: Lake) -> dict[str, _ErasureTarget]:
    validation_root = lake.screened_root
    partition_columns = ["load_date"]
    targets = {
        "snapshot": _ErasureTarget(lake.customer_snapshot_path, [], _drop_subject_rows),
        "rejected": _ErasureTarget(
            quarantine.rejected_orders_path(validation_root),
            partition_columns,
            _anonymize_orders,
        ),
    }
    for dataset in DAILY_DATASETS:
        silver = lake.silver(dataset)
        erase = _anonymize_orders if dataset is ORDERS else _drop_subject_rows
        accepted_path, quarantine_path = quarantine.validation_output_paths(
            validation_root, dataset
        )
        targets[f"silver-{dataset.name}"] = _ErasureTarget(
            silver.path, silver.partitions, erase
        )
        targets[f"accepted-{dataset.name}"] = _ErasureTarget(
            accepted_path, partition_columns, erase
        )
        targets[f"faulty-{dataset.name}"] = _ErasureTarget(
            quarantine_path, partition_columns, _drop_subject_lines, _find_subject_lines
        )

    mart_specs = {
        "dim_customers": ([], _drop_subject_rows),
        "fact_orders": (["order_date"], _anonymize_orders),
    }
    for name, spec in mart_specs.items():
        builds = Folder(lake.spark, f"{lake.mart_path(name)}/data")
        for build in builds.names("update=*"):
            target_name = f"{name}-{build.removeprefix('update=')}"
            targets[target_name] = _ErasureTarget(f"{builds.path}/{build}", *spec)
    return targets
