"""Base class for streaming jobs: sources, checkpointing and exactly-once table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.datasets import Dataset
from tillhouse.incremental.id_index import IdIndex
from tillhouse.session import default_settings, is_local
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.versioned import VersionedTable


class StreamingJob(ABC):
    """A job that streams the `inputs` datasets from `source` into a table.

    Loads must arrive atomically: move a day's directory into bronze only once it is complete.
    The checkpoint and tables are stored under `root` and must be kept together. A new instance
    with the same source and root resumes where the previous one stopped.
    """

    inputs: tuple[Dataset, ...]
    batches_per_compaction = 32

    def __init__(self, source: Bronze | Inbox, root: str) -> None:
        self.spark = source.spark
        self.source = source
        self.root = root

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream with a trigger, such as `processingTime="5 minutes"`."""
        stream_df = self.transform(*map(self.source.stream, self.inputs))
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        settings = {}
        if is_local(self.spark):
            # The default shuffle partition count would open 200 state stores on a single machine.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with default_settings(self.spark, settings):
            return self.sink(writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def superseded_folders(self) -> list[str]:
        """List table directories that the job no longer needs, even to replay its last batch."""
        folders = [
            folder for index in self.indexes() for folder in index.superseded_folders()
        ]
        for manifest_dir in Folder(self.spark, self.root).names("*/versions"):
            path = f"{self.root}/{manifest_dir.removesuffix('/versions')}"
            prev_version = max(VersionedTable(self.spark, path).version - 1, 0)
            folders += VersionedTable(
                self.spark, path, version=prev_version
            ).superseded_folders()
        return folders

    def indexes(self) -> list[IdIndex]:
        """Return the job's ID indexes, which are compacted periodically as batches add files."""
        return []

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. By default, return the single input unchanged."""
        return streams[0]

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Pass each micro-batch to `merge`, which may update rows written by earlier batches."""
        return writer.foreachBatch(self._run_batch)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last completed batch."""

    def table(
        self, name: str, date_column: str | None = None, batch_id: int | None = None
    ) -> VersionedTable:
        """Open one of the job's tables as it was before `batch_id`, or at its latest version."""
        return VersionedTable(self.spark, f"{self.root}/{name}", date_column, batch_id)

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, updating each table exactly once. A batch may be replayed."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.merge(batch_df, batch_id)
        if (batch_id + 1) % self.batches_per_compaction == 0:
            for index in self.indexes():
                index.compact()
