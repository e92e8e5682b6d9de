"""Moving averages over series split into blocks by :class:`~morrowatt.operators.blocks.HourBlocks`."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.operators.blocks import BLOCK_COLUMN, HourBlocks

# Weights within a block double every half-life and must stay well below the maximum double value to avoid overflow.
MAX_HALF_LIVES_PER_BLOCK = 512


def with_trailing_mean(
    df: DataFrame,
    blocks: HourBlocks,
    value: str,
    *,
    hours: int,
    delay: int,
    mean_as: str,
    count_as: str,
) -> DataFrame:
    """Add the mean and count of non-null values over a window of ``hours`` hours ending ``delay`` hours before each row.

    The series must be gap-free. Spark recomputes a sliding frame for every row, so the frame is split into about
    ``sqrt(hours)`` partial sums that neighbouring rows share. Subtracting cumulative sums would be cheaper still, but
    a single extreme outlier would then cause precision loss in every later mean.
    """
    if blocks.before < hours + delay - 1:
        raise ValueError(f"the blocks must see {hours + delay - 1} earlier hours")
    window = blocks.window
    chunk_size = math.isqrt(hours)
    num_chunks, remainder = divmod(hours, chunk_size)

    def lag_or_zero(name: str, offset: int) -> Column:
        return F.coalesce(F.lag(name, delay + offset).over(window), F.lit(0))

    partial_sums = [
        lag_or_zero("_short_sum", index * chunk_size) for index in range(num_chunks)
    ]
    partial_sums += [
        lag_or_zero(value, num_chunks * chunk_size + index)
        for index in range(remainder)
    ]
    helper_columns = {
        "_short_sum": F.sum(value).over(window.rowsBetween(1 - chunk_size, 0)),
        "_seen": F.count(value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    }
    return (
        df.withColumns(helper_columns)
        .withColumns(
            {
                "_total": reduce(operator.add, partial_sums),
                count_as: lag_or_zero("_seen", 0) - lag_or_zero("_seen", hours),
            }
        )
        .withColumn(mean_as, F.try_divide("_total", count_as))
        .drop("_total", *helper_columns)
    )


def with_exponential_mean(
    df: DataFrame,
    blocks: HourBlocks,
    value: str,
    *,
    half_life: float,
    mean_as: str,
    count_as: str,
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Add the exponentially weighted moving average and the running count of each series' non-null values.

    A series must have at most one row per hour. The latest value has weight 1, and weights halve every ``half_life``
    values. A null carries the previous mean forward without decaying the weights. ``resume_from`` optionally provides
    the initial state: each series' mean and count before its first row in ``df``.

    The recurrence is computed as a two-level prefix scan: a running sum within each block, then a fold over one summary
    row per block, which gives every block its initial weighted sum. The history is never truncated.
    """
    if blocks.size > MAX_HALF_LIVES_PER_BLOCK * half_life:
        raise ValueError(
            f"a block may span at most {MAX_HALF_LIVES_PER_BLOCK} half-lives"
        )

    def decay(steps: Column) -> Column:
        return F.pow(0.5, steps / half_life)

    def total_weight(count: Column) -> Column:
        return (1 - decay(count)) / (1 - decay(F.lit(1)))

    keys = list(blocks.keys)
    owned_value = F.when(blocks.owned, F.col(value))
    cumulative_window = blocks.window.rowsBetween(Window.unboundedPreceding, 0)
    position = F.col("_position")
    scaled = df.withColumn("_position", F.count(owned_value).over(cumulative_window))
    scaled = scaled.withColumn("_scaled", owned_value * decay(1 - position))

    block_summaries = scaled.groupBy(*keys, BLOCK_COLUMN).agg(
        F.max(position).alias("_count"),
        (F.sum("_scaled") * decay(F.max(position) - 1)).alias("_sum"),
    )
    if resume_from is not None:
        initial_sum = (F.col(mean_as) * total_weight(F.col(count_as))).alias("_sum")
        initial_state = resume_from.select(
            *keys, F.col(count_as).alias("_count"), initial_sum
        )
        block_summaries = block_summaries.unionByName(
            initial_state, allowMissingColumns=True
        )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_first(BLOCK_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = F.collect_list(
        F.when(F.col("_count") > 0, F.struct("_count", "_sum"))
    ).over(preceding_window)
    start_sum = F.aggregate(
        preceding_blocks,
        F.lit(0.0),
        lambda acc, block: acc * decay(block["_count"]) + block["_sum"],
    )
    block_start_states = block_summaries.select(
        *keys,
        BLOCK_COLUMN,
        F.coalesce(F.sum("_count").over(preceding_window), F.lit(0)).alias(
            "_start_count"
        ),
        start_sum.alias("_start_sum"),
    )

    count = F.col("_start_count") + position
    weighted_sum = F.col("_start_sum") * decay(position) + F.col("_running") * decay(
        position - 1
    )
    return (
        scaled.withColumn(
            "_running", F.coalesce(F.sum("_scaled").over(cumulative_window), F.lit(0.0))
        )
        .join(block_start_states, [*keys, BLOCK_COLUMN])
        .select(
            *df.columns,
            count.alias(count_as),
            F.try_divide(weighted_sum, total_weight(count)).alias(mean_as),
        )
    )
