"""Monetary arithmetic. From staging onward, amounts are two-place decimals, rounded only once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"

# The smallest amount that rounds to nine integer digits and overflows MONEY.
_OVERFLOW_THRESHOLD = 99_999_999.995


def money_sql(column: str) -> str:
    """Return SQL that rounds a double to cents, half away from zero. NaN and infinities give null.

    Overflow fails the job regardless of the session's ANSI setting, because a null would
    silently drop the amount from every total.
    """
    overflows = (
        f"abs({column}) >= {_OVERFLOW_THRESHOLD}D AND abs({column}) < double('inf')"
    )
    error_message = f"'{column} does not fit {MONEY}: ' || string({column})"
    return (
        f"if({overflows}, raise_error({error_message}), try_cast({column} AS {MONEY}))"
    )


def mean_money(column: str) -> Column:
    """Return the mean rounded to cents. `avg` rounds to six places first and can be a cent off."""
    return F.round(try_divide(F.sum(column), count(column)), 2).cast(MONEY)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change to two decimal places, or null if `previous` is null or 0."""
    return (F.round(try_divide(current - previous, previous), 4) * 100).cast(MONEY_SUM)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts as doubles without rounding; null if `denominator` is null or 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
