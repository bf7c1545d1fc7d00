"""Helpers for building test rows. All IDs, names and addresses are fake."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.datasets import Dataset
from tillhouse.sources.lake import Lake


def march_date(day: int) -> date:
    return date(2026, 3, day)


def march_timestamp(day: int, time_of_day: str = "00:00") -> datetime:
    return datetime.fromisoformat(f"{march_date(day)} {time_of_day}")


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw(spark: SparkSession, dataset: Dataset, *rows: Mapping) -> DataFrame:
    return make_df(spark, dataset.raw_schema, rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as tuples (scalars for a single column), sorted with nulls last."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def order(
    order_id: str | None, day: int, time_of_day: str = "12:00:00", **overrides
) -> dict:
    """Build a valid raw order with its timestamp and load date on the given day in March."""
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 50.0,
        "total_amount": 50.0,
        "status": "COMPLETED",
        "order_timestamp": f"{march_date(day)}T{time_of_day}",
        "load_date": march_date(day),
    } | overrides


def view(
    event_id: str | None, day: int, time_of_day: str = "12:00:00", **overrides
) -> dict:
    """Build a valid raw page view with its timestamp and load date on the given day in March."""
    return {
        "event_id": event_id,
        "session_id": "S1",
        "customer_id": "C1",
        "url": "/",
        "device": "Phone",
        "referral_source": "Search",
        "event_timestamp": f"{march_date(day)}T{time_of_day}",
        "load_date": march_date(day),
    } | overrides


def customer(
    customer_id: str | None, day: int, tier: str = "Starter", **overrides
) -> dict:
    """Build a customer snapshot row as of midnight on the given day in March."""
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Example",
        "email": f"{customer_id}@example.test",
        "tier": tier,
        "city": "Northby",
        "updated_at": f"{march_date(day)}T00:00:00",
        "load_date": march_date(day),
    } | overrides


def make_product(product_id: str | None, **overrides) -> dict:
    defaults = {"name": "Hammer", "category": "Tools", "base_price": 50.0}
    return {"product_id": product_id} | defaults | overrides


def land(lake: Lake, dataset: Dataset, *rows: Mapping) -> None:
    lake.bronze.land(dataset, raw(lake.spark, dataset, *rows))
