"""Aggregate expressions shared by reports for monetary amounts, counts and weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def sum_or_zero(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`, returning 0 instead of null."""
    value = col(column) if where is None else when(where, col(column))
    return coalesce(F.sum(value), lit(0))
