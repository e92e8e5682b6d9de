"""Repartitioning by row count.

Spark sizes file splits and shuffle partitions by compressed bytes. Time series compress so well that a single task can
get many millions of rows, all of which a sort or an aggregation holds in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.functions import ColumnOrName
from morrowatt.runtime import task_count

ROWS_PER_TASK = 1_000_000
# Keys are considered skewed if the largest partition exceeds this multiple of the mean partition size.
MAX_SKEW = 1.4


def repartition_by_row_count(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys`` to at most about ``ROWS_PER_TASK`` rows each. Counts eagerly; small inputs are unchanged."""
    row_count = df.count()
    if row_count <= ROWS_PER_TASK:
        return df
    return df.repartition(
        task_count(df.sparkSession, row_count, 1, ROWS_PER_TASK), *keys
    )


def repartition_for_ranking(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition like :func:`repartition_by_row_count`, in preparation for a top-N-per-key query.

    Without skew, all rows of a key go to one partition and ranking needs no further shuffle. Otherwise the keys are
    salted with the input partition ID, so that a hot key is reduced within each partition before the final shuffle.
    """
    row_count = df.count()
    if row_count <= ROWS_PER_TASK:
        return df
    num_partitions = task_count(df.sparkSession, row_count, 1, ROWS_PER_TASK)
    (max_partition_rows,) = (
        df.groupBy(F.pmod(F.hash(*keys), num_partitions))
        .count()
        .agg(F.max("count"))
        .first()
    )
    if max_partition_rows <= MAX_SKEW * row_count / num_partitions:
        return df.repartition(num_partitions, *keys)
    return (
        df.withColumn("_task", F.spark_partition_id())
        .repartition(num_partitions, *keys, "_task")
        .drop("_task")
    )
