"""Base class and helpers for streaming jobs.

Revisions arrive months late, so no watermark is safe: it would either drop them or keep months of rows in the state
store. Each job keeps its state in partitioned Parquet tables instead, and merges every micro-batch into the affected
partitions. All merges are idempotent and independent of arrival order. On restart, Spark retries the interrupted
micro-batch, so no other recovery logic is needed.

The cost of a batch scales with the partitions it affects. Jobs with a ``partition_by`` argument default to monthly
partitions, which suit backfills and daily triggers; use :func:`~morrowatt.sources.table.by_day` for a live feed with
frequent triggers.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from morrowatt.functions import ColumnOrName
from morrowatt.operators.ranking import first_per_key
from morrowatt.runtime import run_concurrently, create_scratch_dir, scratch_scope
from morrowatt.sources.drift import conform_to_schema, union_by_name
from morrowatt.sources.lake import Lake
from morrowatt.sources.table import Partitioning, Table
from morrowatt.streaming.feeds import Feed

PartitioningFactory = Callable[[str], Partitioning]

FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """Base class for jobs that read ``feeds`` and store their tables and streaming checkpoint under ``folder``."""

    feeds: ClassVar[tuple[Feed, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, rows: DataFrame) -> DataFrame:
        """Filter and cast the input using row-level transformations only."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        """Merge prepared rows into the stored tables. ``batch_name`` is stable across retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def follow(
        self,
        lake_dir: str,
        landing_dir: str | None = None,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the streaming query, reading each feed from the lake or the landing directory.

        With a trigger interval such as ``every="15 minutes"`` the query keeps running; otherwise it stops after
        processing all available data.
        """
        landing_dir = landing_dir or Lake(self.spark, lake_dir).landing_dir
        streams = [
            feed.follow(
                self.spark, lake_dir if feed.is_stored else landing_dir, files_per_batch
            )
            for feed in self.feeds
        ]
        return self._start(streams, f"{self.folder}/checkpoints/live", every)

    def backfill(self, snapshot_dir: str) -> DataFrame:
        """Stream an entire snapshot through the job and return the result. Rerun to resume an interrupted backfill."""
        streams = run_concurrently(
            self.spark,
            [partial(feed.replay, self.spark, snapshot_dir) for feed in self.feeds],
        )
        self._start(
            streams, create_scratch_dir(self.spark, "backfill"), every=None
        ).awaitTermination()
        return self.result()

    def _start(
        self, streams: Sequence[DataFrame], checkpoint_dir: str, every: str | None
    ) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            union_by_name(streams)
            .writeStream.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
        )
        run_name = checkpoint_dir.rpartition("/")[2]

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.merge(self.prepare(batch_df), f"{run_name}-{batch_id}")

        return writer.foreachBatch(merge_batch).start()


def upsert_by_priority(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> list[str]:
    """Upsert a batch into ``table``, keeping the first row per key by ``order_by``, and return the affected partitions."""
    partitions = table.periods_of(batch_df)
    candidates_df = table.read_or_empty(partitions).unionByName(
        conform_to_schema(batch_df, table.schema)
    )
    table.update(first_per_key(candidates_df, keys, order_by), partitions)
    return partitions
