"""Utilities for reading corpus text and partitioning it into blocks that each fit in one task."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from morrowatt.llm.arrays import split_batches

MEGABYTE = 1 << 20
# Spark tracks metadata for every shuffle partition. Above this limit, a task processes several blocks sequentially.
MAX_PARTITIONS = 1 << 16


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text`` as UTF-8 bytes, treating null text as empty and dropping rows with a null id."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    ).where(F.col("doc_id").isNotNull())


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: pa.Schema,
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_bytes`` of text, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield from func(batch).to_batches()
        # Python workers are reused, and Arrow would otherwise retain its freed buffers through all later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with cloudpickle to include its class definition, which a plain broadcast omits."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@dataclass(frozen=True)
class BlockedRows:
    """A DataFrame partitioned evenly by its ``block`` column, an integer in ``[0, count)``.

    A query plan that uses the same blocks several times shuffles them only once.
    """

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, num_blocks: int) -> BlockedRows:
        """Repartition ``df`` by its ``block`` column."""
        return cls(
            df.repartitionById(min(num_blocks, MAX_PARTITIONS), "block"), num_blocks
        )

    @classmethod
    def of_texts(cls, df: DataFrame, block_bytes: int) -> BlockedRows:
        """Hash-partition whole documents by id, so that no source or group of duplicates skews a block."""
        total_bytes = df.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return cls.deal(
            df.withColumn(
                "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
            ),
            num_blocks,
        )

    def map(
        self, func: Callable[[int, pa.Table], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        """Call ``func`` with the id and rows of each non-empty block."""
        return self.rows.groupBy("block").applyInArrow(
            lambda key, rows: func(key[0].as_py(), rows), from_arrow_schema(schema)
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Like :meth:`map`, but cogroup with ``other_df`` on ``block`` and also pass its rows to ``func``."""
        cogrouped = self.rows.groupBy("block").cogroup(
            BlockedRows.deal(other_df, self.count).rows.groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda key, left, right: func(key[0].as_py(), left, right),
            from_arrow_schema(schema),
        )


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's documents into a deterministic order, independent of shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
