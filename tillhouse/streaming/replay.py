"""Replay historical loads through a streaming job for backfills or testing."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.dates import MIN_LOAD_DATE, DateRange, date_span
from tillhouse.operators.frames import union_all
from tillhouse.session import map_concurrently
from tillhouse.sources.extracts import Extract
from tillhouse.streaming.base import StreamingJob


def replay(job: StreamingJob, extract: Extract, num_deliveries: int = 3) -> DataFrame:
    """Send all of an extract's loads to a job's `Inbox` in several deliveries; return its output.

    The stream stops after each delivery and resumes from its checkpoint for the next.
    """
    raw_dfs = {dataset: extract.read(dataset) for dataset in job.inputs}
    load_dates = union_all(df.select("load_date") for df in raw_dfs.values())
    span = date_span(load_dates) or DateRange.of(MIN_LOAD_DATE)
    period_days = math.ceil(len(span) / num_deliveries)
    periods = [
        DateRange(start, start + timedelta(period_days - 1))
        for start in list(span)[::period_days]
    ]

    def stage_delivery(period: DateRange) -> list[Callable[[], None]]:
        in_period = period.covers("load_date")
        return [
            job.source.prepare(dataset, df.filter(in_period))
            for dataset, df in raw_dfs.items()
        ]

    for publish_callbacks in map_concurrently(job.spark, stage_delivery, periods):
        for publish in publish_callbacks:
            publish()
        job.catch_up()
    return job.read()
