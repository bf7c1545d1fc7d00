"""Declarative data quality checks on model columns. A check passes if it finds no violations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.operators.frames import filter_not_null, literal_frame, union_all
from tillhouse.operators.history import next_valid_from
from tillhouse.session import map_concurrently

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """A rule for one column; `is_violation` builds the predicate that is true when it fails.

    A `per_value` check is evaluated once per distinct non-null value and may also reference the
    `occurrences` column. All other checks are evaluated per row.
    """

    model: str
    column: str
    name: str
    is_violation: Callable[[Column], Column]
    per_value: bool = False

    @property
    def condition(self) -> Column:
        return self.is_violation(col(self.column))

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing rows, or the failing values with their `occurrences`."""
        return (value_counts(df, self.column) if self.per_value else df).filter(
            self.condition
        )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        filter_not_null(df, column)
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )


def not_null(model: str, column: str) -> Check:
    return Check(model, column, "not_null", isnull)


def positive_amount(model: str, column: str) -> Check:
    return Check(
        model, column, "positive_amount", lambda amount: amount.isNull() | (amount <= 0)
    )


def unique(model: str, column: str) -> Check:
    return Check(
        model, column, "unique", lambda _: col("occurrences") > 1, per_value=True
    )


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    return Check(
        model, column, "accepted_values", lambda v: ~v.isin(*values), per_value=True
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null `key` values missing from the parent table, with their `occurrences`.

    Both sides are reduced to one row per value first, so a hot key cannot skew the join.
    """
    return value_counts(child_df, key).join(
        parent_df.select(key).distinct(), key, "left_anti"
    )


def find_scd2_violations(versions: DataFrame, key: str) -> DataFrame:
    """Return the keys whose SCD Type 2 history has gaps, overlaps, or not exactly one current row.

    Gaps leave facts unmatched, while overlaps and multiple current rows cause join fan-out.
    """
    next_start = col("_successor")
    stats_df = (
        versions.withColumn("_successor", next_valid_from(key))
        .groupBy(key)
        .agg(
            count_if(col("valid_to") < next_start).alias("gaps"),
            count_if(col("valid_to") > next_start).alias("overlaps"),
            count_if("is_current").alias("current_rows"),
        )
    )
    return stats_df.filter("gaps > 0 OR overlaps > 0 OR current_rows != 1")


@dataclass(frozen=True)
class CheckReport:
    """One result per check: model, column_name, check_name, failures and passed."""

    results: list[Row]

    @property
    def failed(self) -> list[Row]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return literal_frame(
            spark, (result.asDict() for result in self.results), _RESULT_SCHEMA
        )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> CheckReport:
    """Count violations for every check without failing fast. Models are checked concurrently."""
    checks_by_model = group_checks_by_model(checks)

    def run_model_checks(model: str) -> list[Row]:
        df = models[model]
        model_checks = checks_by_model[model]
        row_checks = [check for check in model_checks if not check.per_value]
        first, *rest = [check for check in model_checks if check.per_value] or [None]
        counts = [
            _count_violations(df, first, row_checks),
            *(_count_violations(df, check, []) for check in rest),
        ]
        return union_all(counts).withColumn("passed", col("failures") == 0).collect()

    spark = next(iter(models.values())).sparkSession
    report = CheckReport(
        sorted(chain(*map_concurrently(spark, run_model_checks, checks_by_model)))
    )
    level = logging.INFO if report.passed else logging.WARNING
    log.log(level, "%d of %d data checks failed", len(report.failed), len(checks))
    return report


def group_checks_by_model(checks: Sequence[Check]) -> dict[str, list[Check]]:
    grouped: dict[str, list[Check]] = {}
    for check in checks:
        grouped.setdefault(check.model, []).append(check)
    return grouped


def violated_columns(checks: Sequence[Check]) -> Column:
    """Return an array of the names of the columns that fail their row-level checks."""
    return array_compact(
        array(*(when(check.condition, check.column) for check in checks))
    )


def _count_violations(
    df: DataFrame, value_check: Check | None, row_checks: Sequence[Check]
) -> DataFrame:
    """Return one result row per check in a single scan, evaluating row checks while aggregating."""
    failures = {check: count_if(check.condition) for check in row_checks}
    if value_check is not None:
        aliases = {
            check: f"_failures_{index}" for index, check in enumerate(row_checks)
        }
        df = df.groupBy(value_check.column).agg(
            F.count("*").alias("occurrences"),
            *(failures[check].alias(name) for check, name in aliases.items()),
        )
        failures = {check: sum_or_zero(name) for check, name in aliases.items()}
        failures[value_check] = count_if(
            isnotnull(value_check.column) & value_check.condition
        )

    results = [
        struct(
            lit(check.model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            count.alias("failures"),
        )
        for check, count in failures.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
