"""Helpers for combining and formatting DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.types import DecimalType, StructType

from tillhouse.functions.conditions import all_of
from tillhouse.functions.keys import sort_hash


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Supports predicate pushdown, unlike `dropna`."""
    return df.filter(all_of(col(column).isNotNull() for column in columns))


def group_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Cluster rows by key within each partition to improve shuffle compression."""
    return df.sortWithinPartitions(sort_hash(key))


def move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Move `columns` to the front."""
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, needs no Python workers."""
    values = from_json(
        lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(values))


def to_client_types(df: DataFrame) -> DataFrame:
    """Cast a final result to types that all clients support.

    Decimals are cast to double. `valid_to` is cast to string because the year 9999 overflows
    nanosecond timestamps.
    """
    casts = {
        field.name: col(field.name).cast("double")
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    if "valid_to" in df.columns:
        casts["valid_to"] = col("valid_to").cast("string")
    return df.withColumns(casts)
