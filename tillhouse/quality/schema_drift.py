"""Detect fields added, dropped or retyped upstream, which reading with a fixed schema hides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    when,
)

from tillhouse.datasets import Dataset
from tillhouse.functions.lines import with_json_cells
from tillhouse.operators.frames import filter_not_null
from tillhouse.session import default_settings
from tillhouse.sources.scratch import materialize

ABSENT = "absent"

# Maps Spark variant type names to JSON types. Any unlisted type is a number.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def profile_field_types(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the JSON objects in each load by top-level field and type.

    A declared field missing from an object has the type `absent`. `drift` classifies the field as
    undeclared, missing, retyped or ok, and `first_seen` is the first load with that field and type.
    Lines that are not exactly one complete JSON object are skipped.
    """
    objects_df = filter_not_null(with_json_cells(lines_df, dataset.schema), "cells")
    fields = try_parse_json("line").cast("map<string, variant>")
    field_types = map_entries(
        transform_values(fields, lambda _, value: _json_type(value))
    )
    # Nearly all objects in a load share a few schemas, so aggregate before exploding the fields.
    with default_settings(lines_df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        schema_counts_df = materialize(
            objects_df.groupBy("load_date", field_types.alias("shape")).count()
        )

    missing_fields = array_except(lit(dataset.columns), col("shape.key"))
    missing_entries = transform(missing_fields, lambda name: struct(name, lit(ABSENT)))
    entries = concat(
        "shape", missing_entries.cast(schema_counts_df.schema["shape"].dataType)
    )
    field_counts_df = (
        schema_counts_df.select(
            "load_date", "count", inline(entries).alias("field_name", "json_type")
        )
        .groupBy("load_date", "field_name", "json_type")
        .agg(F.sum("count").alias("line_count"))
    )
    load_totals_df = schema_counts_df.groupBy("load_date").agg(
        F.sum("count").alias("objects")
    )
    json_type = col("json_type")
    drift = (
        when(~col("field_name").isin(dataset.columns), "undeclared")
        .when(json_type == ABSENT, "missing")
        .when(json_type.isin("string", "null"), "ok")
        .otherwise("retyped")
    )
    return field_counts_df.join(load_totals_df, "load_date").select(
        *field_counts_df.columns,
        (col("line_count") / col("objects")).alias("share"),
        drift.alias("drift"),
        F.min("load_date")
        .over(Window.partitionBy("field_name", "json_type"))
        .alias("first_seen"),
    )


def _json_type(value: Column) -> Column:
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    variant_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    return coalesce(type_map[variant_type], lit("number"))
