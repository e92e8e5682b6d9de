"""Top-N selection per key and balanced range partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.functions import ColumnOrName


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, with their 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per key, even for hot
    keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def repartition_by_balanced_ranges(
    rows: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` into partitions with roughly equal row counts.

    Ties are broken by the input partition ID, so even rows with the same key are spread across partitions. This is safe
    under retries: a retried task has the same partition ID and rows, and sends them to the same output partitions.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    return (
        rows.withColumn("_task", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order, "_task")
        .drop("_task")
    )
