"""Persistent views in the Spark catalog that let other sessions query lake tables by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import scratch_path


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def build_parquet_query(
    spark: SparkSession, path: str | None, schema: StructType
) -> str:
    """Build SQL that selects from a Parquet directory, or returns no rows if `path` is None.

    The directory is listed on every query, so sessions never use stale file or partition listings.
    """
    columns = ", ".join(
        f"CAST({_quote_identifier(field.name) if path else 'NULL'} AS {field.dataType.simpleString()}) "
        f"AS {_quote_identifier(field.name)}"
        for field in schema
    )
    source_clause = (
        f"FROM parquet.{_quote_identifier(Folder(spark, path).uri())}"
        if path
        else "WHERE false"
    )
    return f"SELECT {columns} {source_clause}"


def create_or_alter_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    """Create a view or alter it in place; `CREATE OR REPLACE` would drop it first."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a database in the shared scratch directory, and drop it and its views on exit."""
    name = f"tillhouse_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{path}}",
        path=scratch_path(spark, "database"),
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
