"""String normalization and truncation for warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit

# Widths of the warehouse's text columns, in code points.
ID_WIDTH = 64
NAME_WIDTH = 255
URL_WIDTH = 255
CATEGORY_WIDTH = 100
LABEL_WIDTH = 50


def truncate_sql(column: str, width: int) -> str:
    """Return SQL that truncates a string to the width of its warehouse column."""
    return f"substring({column}, 1, {width})"


def fit(column: str, width: int) -> Column:
    return expr(truncate_sql(column, width)).alias(column)


def status_sql(column: str) -> str:
    """Return SQL that trims and uppercases a status. Tabs are kept for quality checks to flag."""
    return f"upper(trim({column}))"


def email_sql(column: str) -> str:
    return f"lower(trim({column}))"


def is_blank(column: str) -> Column:
    """Check whether a string is empty or contains only spaces, tabs and carriage returns."""
    return btrim(column, lit(" \t\r")) == ""
