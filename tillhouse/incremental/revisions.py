"""Apply late-arriving rows by rewriting only the affected data instead of all later history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.dates import distinct_dates
from tillhouse.functions.times import date_of
from tillhouse.operators.dedup import split_possible_matches
from tillhouse.operators.frames import union_all
from tillhouse.sources.parquet import append_partitioned, would_write_small_files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable


class SnapshotLookback:
    """The per-customer lookback window for a batch of staged snapshots.

    A batch contains nearly every customer, so all windows cover its first load date onward. Only
    the few customers with a backdated snapshot look back further, to their earliest `updated_at`.
    """

    def __init__(self, snapshots: DataFrame) -> None:
        min_dates = snapshots.agg(
            F.min("load_date"), F.min(date_of("updated_at"))
        ).first()
        self._everyone_from, self._anyone_from = (day or date.max for day in min_dates)
        self._backdated = (
            snapshots.filter(date_of("updated_at") < self._everyone_from)
            .groupBy(col("customer_id").alias("_customer"))
            .agg(F.min("updated_at").alias("_since"))
        )
        if self._anyone_from < self._everyone_from:
            self._backdated = materialize(self._backdated)

    def rows_of(self, table: VersionedTable, time_column: str) -> DataFrame:
        """Read the lookback window from a table partitioned by the date of `time_column`."""
        recent_dates = table.dates_from(self._everyone_from)
        older_rows = table.read(table.dates_from(self._anyone_from) - recent_dates)
        in_window = (col("customer_id") == col("_customer")) & (
            col(time_column) >= col("_since")
        )
        return table.read(recent_dates).unionByName(
            older_rows.join(self._backdated, in_window, "left_semi")
        )


def replace_rows(
    table: VersionedTable,
    before: DataFrame,
    after: DataFrame,
    key_columns: Sequence[str],
) -> set[date | None]:
    """Replace the existing rows `before` with `after` and return the affected partition dates.

    Rows present in both are left in place, so a partition is rewritten only if a row is deleted
    from it. Its remaining rows are written without a shuffle, unless they are fragmented across
    many small files. `key_columns` must form a unique, non-null key.
    """
    columns, sign = before.columns, col("_sign")
    signed_dfs = [
        before.withColumn("_sign", lit(-1)),
        after.withColumn("_sign", lit(1)),
    ]
    changes = materialize(
        union_all(signed_dfs)
        .groupBy(columns)
        .agg(F.sum(sign).alias("_sign"))
        .filter(sign != 0)
    )
    deletes = changes.filter(sign < 0)
    rewrite_dates = distinct_dates(deletes, table.date_column)
    existing = table.read(rewrite_dates)
    inserts = changes.filter(sign > 0).select(columns)
    deleted_keys = deletes.select(*key_columns).to(existing.select(*key_columns).schema)
    unmatched, candidates = split_possible_matches(existing, deleted_keys, key_columns)
    to_rebalance = candidates.join(
        deleted_keys, list(key_columns), "left_anti"
    ).unionByName(inserts)
    output_df = unmatched.unionByName(to_rebalance.hint("rebalance", table.date_column))
    should_shuffle = would_write_small_files(existing, [table.date_column])
    return table.replace_dates(
        rewrite_dates, output_df, partial(append_partitioned, gather=should_shuffle)
    )
