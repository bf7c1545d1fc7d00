"""Streaming job that monitors the volume and lateness of incoming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import DAILY_DATASETS
from tillhouse.quality.monitoring import compute_row_lateness
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.base import StreamingJob


class LoadMonitorStream(StreamingJob):
    """Count the total, undated and late rows of each load as its files arrive.

    Uses a streaming aggregation with one state row per dataset and load date.
    """

    inputs = DAILY_DATASETS

    def transform(self, *streams: DataFrame) -> DataFrame:
        days_late = col("days_late")
        return (
            compute_row_lateness(dict(zip(self.inputs, streams)))
            .groupBy("dataset", "load_date")
            .agg(
                count("*").alias("row_count"),
                count_if(days_late.isNull()).alias("undated_rows"),
                count_if(days_late > 0).alias("late_rows"),
                coalesce(F.max(days_late), lit(0)).alias("max_days_late"),
            )
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return super().sink(writer.outputMode("complete"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances when the batch is computed, so materialize it even if the table
        # has already committed this batch.
        self.table("loads", batch_id=batch_id).overwrite(materialize(batch_df))

    def read(self) -> DataFrame:
        return self.table("loads").read()
