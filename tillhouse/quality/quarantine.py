"""Quarantine invalid records with a rejection reason, so that no data is dropped silently."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from tillhouse.datasets import ORDERS, Dataset
from tillhouse.dates import distinct_dates
from tillhouse.functions.conditions import any_of
from tillhouse.functions.lines import (
    CORRUPT_RECORD_COLUMN,
    cast_cell,
    with_csv_cells,
    with_json_cells,
)
from tillhouse.functions.text import is_blank
from tillhouse.functions.times import parse_time
from tillhouse.operators.dedup import (
    ascending,
    first_per_key,
    split_possible_duplicates,
)
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans import silver
from tillhouse.session import run_concurrently
from tillhouse.sources.load_table import LoadPartitionedTable
from tillhouse.sources.scratch import materialize, scratch_scope


class LineValidationResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def validate_lines(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each data line with its position, parsed fields and failure `reason` (null if valid).

    Parsing matches the bronze readers exactly. Headers and blank lines are skipped.
    """
    non_blank_df = lines_df.filter(~is_blank("line"))
    cells = col("cells")
    if dataset.file_format == "json":
        parsed_df = with_json_cells(non_blank_df, dataset.schema)
        is_malformed = cells.isNull()
    else:
        parsed_df = with_csv_cells(
            non_blank_df.filter(col("line_no") != 1), dataset.schema
        )
        is_malformed = cells[CORRUPT_RECORD_COLUMN].isNotNull()

    fields = {
        field.name: cast_cell(cells[field.name], field.dataType)
        for field in dataset.schema
    }
    has_cast_error = any_of(
        cells[name].isNotNull() & fields[name].isNull() for name in fields
    )
    reason = (
        when(is_malformed, "malformed")
        .when(has_cast_error, "bad_number")
        .when(any_of(cells[name].isNull() for name in dataset.required), "missing_key")
        .when(parse_time(f"cells.{dataset.time_column}").isNull(), "bad_time")
    )
    return parsed_df.select(
        *lines_df.drop("line").columns,
        reason.alias("reason"),
        "line",
        *(value.alias(name) for name, value in fields.items()),
    )


def validation_output_paths(root: str, dataset: Dataset) -> tuple[str, str]:
    """Return the output paths for a dataset's accepted rows and quarantined lines."""
    return f"{root}/accepted/{dataset.name}", f"{root}/quarantine/{dataset.name}_lines"


def rejected_orders_path(root: str) -> str:
    return f"{root}/quarantine/orders"


def validate_and_write_lines(
    lines_df: DataFrame, dataset: Dataset, root: str
) -> LineValidationResult:
    """Write valid lines as parsed rows to `root`/accepted and invalid ones to `root`/quarantine."""
    spark, (accepted_path, quarantine_path) = (
        lines_df.sparkSession,
        validation_output_paths(root, dataset),
    )
    with scratch_scope(spark):
        validated_df = materialize(validate_lines(lines_df, dataset))
        load_dates = distinct_dates(lines_df)
        valid_df = validated_df.filter(col("reason").isNull()).drop("reason", "line")
        invalid_df = filter_not_null(validated_df, "reason").drop(*dataset.columns)
        output_dfs = run_concurrently(
            spark,
            lambda: _write_loads(valid_df, accepted_path, load_dates),
            lambda: _write_loads(invalid_df, quarantine_path, load_dates),
        )
    return LineValidationResult(*output_dfs)


def find_rejected_orders(raw_df: DataFrame) -> DataFrame:
    """Return the raw orders dropped during cleaning, unchanged, each with its `reason`.

    Ranking an order's duplicates with a window would send them all to one task. Instead, each row
    gets an ID, materialized to keep it stable, and is joined to the IDs retained by deduplication.
    Rows known to be unique bypass the shuffle.
    """
    indexed_df = materialize(raw_df.withColumn("_row", monotonically_increasing_id()))
    unique_df, candidates_df = split_possible_duplicates(
        indexed_df, ["order_id", "load_date"]
    )
    keyed_df = filter_not_null(candidates_df, "order_id").withColumn(
        "_time_text", col("order_timestamp")
    )
    retained_ids_df = first_per_key(
        silver.with_parsed_time(keyed_df, ORDERS),
        ["order_id", "load_date"],
        [*silver.dedup_order(ORDERS), *ascending(["_time_text", "_row"])],
    ).select("_row", lit(True).alias("_survives"))

    reason = (
        when(col("order_id").isNull(), "null_id")
        .when(col("_survives").isNull(), "duplicate")
        .when(~silver.is_valid_order(), "bad_amount")
    )
    validated_df = (
        candidates_df.join(retained_ids_df, "_row", "left")
        .unionByName(unique_df.withColumn("_survives", lit(True)))
        .withColumn("reason", reason)
    )
    return filter_not_null(validated_df, "reason").select(
        "load_date", *ORDERS.columns, "reason"
    )


def quarantine_orders(raw_df: DataFrame, root: str) -> DataFrame:
    """Write rejected orders to `root`/quarantine and return the full quarantine table."""
    with scratch_scope(raw_df.sparkSession):
        return _write_loads(
            find_rejected_orders(raw_df),
            rejected_orders_path(root),
            distinct_dates(raw_df),
        )


def _write_loads(df: DataFrame, path: str, load_dates: Collection[date]) -> DataFrame:
    table = LoadPartitionedTable(df.sparkSession, path, df.schema)
    table.replace_loads(df, load_dates)
    return table.read()
