"""Check result history across runs, used to distinguish new failures from existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tillhouse.quality.checks import CheckReport
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.lake import Lake

CHECK_RESULTS = "check_results"


def record_check_results(lake: Lake, report: CheckReport) -> None:
    """Append a run's results, all with the same `checked_at` timestamp."""
    _with_checked_at(lake, report).write.mode("append").parquet(
        lake.mart_path(CHECK_RESULTS)
    )


def read_check_results(lake: Lake) -> DataFrame:
    """Read the results of all recorded runs."""
    path = lake.mart_path(CHECK_RESULTS)
    empty_df = _with_checked_at(lake, CheckReport([]))
    if not Folder(lake.spark, path).exists():
        return empty_df
    return lake.spark.read.schema(empty_df.schema).parquet(path)


def _with_checked_at(lake: Lake, report: CheckReport) -> DataFrame:
    return report.to_frame(lake.spark).withColumn("checked_at", current_timestamp())
