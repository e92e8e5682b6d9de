"""Window functions over hourly series of any length.

A window partitioned only by series key processes the longest series in a single task. :class:`HourBlocks` splits each
series into fixed-duration blocks and replicates rows near a block boundary into the adjacent blocks. For the rows a
block owns, a window over that block then gives exactly the same results as a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from morrowatt.functions.clock import from_epoch_hour, to_epoch_hour, utc_hour
from morrowatt.runtime import materialize, task_count

BLOCK_COLUMN = "_block"
BLOCK_HOURS = 2048
HOURS_PER_TASK = 400_000


def compute_series_spans(
    df: DataFrame, keys: Sequence[str], time_col: str = "hour_utc"
) -> DataFrame:
    """Return the ``first_hour`` and ``last_hour`` of each series."""
    return df.groupBy(*keys).agg(
        utc_hour(F.min(time_col)).alias("first_hour"),
        utc_hour(F.max(time_col)).alias("last_hour"),
    )


def compute_num_partitions(spans: DataFrame) -> int:
    """Return a partition count, at least two, based on the total hours in ``spans``. Triggers a Spark action.

    Spark sizes partitions by shuffle bytes, and hourly rows compress so well that each task would get many millions.
    """
    total_hours = spans.agg(
        F.sum(to_epoch_hour("last_hour") - to_epoch_hour("first_hour") + 1)
    ).collect()[0][0]
    return max(
        2, task_count(spans.sparkSession, total_hours or 0, BLOCK_HOURS, HOURS_PER_TASK)
    )


@dataclass(frozen=True)
class HourBlocks:
    """Partitions series into blocks of ``size`` hours with an overlap of ``before`` earlier and ``after`` later hours.

    Call :meth:`spread` or :meth:`resample`, apply window functions over :attr:`window`, then call :meth:`gather`.
    """

    keys: Sequence[str]
    before: int = 0
    after: int = 0
    size: int = BLOCK_HOURS
    time: str = "hour_utc"

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by series and block, and ordered by time."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(self.time)

    @property
    def owned(self) -> Column:
        """Whether a row belongs to its block, rather than being an overlap row replicated from another block."""
        return self._block_of(to_epoch_hour(self.time)) == F.col(BLOCK_COLUMN)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to its own block and replicate it into every block whose overlap includes it."""
        hour = to_epoch_hour(self.time)
        block_ids = F.sequence(
            self._block_of(hour - self.after), self._block_of(hour + self.before)
        )
        return df.withColumn(BLOCK_COLUMN, F.explode(block_ids))

    def gather(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows and the block column."""
        return df.filter(self.owned).drop(BLOCK_COLUMN)

    def resample(
        self,
        points: DataFrame,
        spans: DataFrame,
        aggregates: Mapping[str, Column],
        interpolate: Sequence[str] = (),
    ) -> DataFrame:
        """Assign ``points`` to blocks and aggregate them into exactly one row for every hour of each series' span.

        ``spans`` has one row per series with ``first_hour`` and ``last_hour``, which must cover all its points. Its
        other columns are repeated on all rows of the series. ``aggregates`` must ignore nulls; in an hour without
        points, each is null or its result for empty input. For those named in ``interpolate``, a null between two
        non-null hours is replaced by their mean.

        The aggregation, gap filling and downstream windows share one shuffle. Empty hours are not shuffled, apart from
        each block's two boundary hours; they are generated afterwards by exploding the row that precedes each gap.
        ``spans`` is materialized eagerly, since its total hours determine the number of shuffle partitions.
        """
        if interpolate and min(self.before, self.after) < 1:
            raise ValueError(
                "to interpolate, the blocks must see one hour on each side"
            )
        spans = materialize(spans, "spans")
        constant_cols = [
            name
            for name in spans.columns
            if name not in (*self.keys, "first_hour", "last_hour")
        ]
        hourly = (
            self.spread(points)
            .withColumn("_hour", to_epoch_hour(self.time))
            .unionByName(
                self._end_hours(spans, constant_cols), allowMissingColumns=True
            )
            .repartition(compute_num_partitions(spans), *self.keys, BLOCK_COLUMN)
            .groupBy(*self.keys, BLOCK_COLUMN, "_hour")
            .agg(
                *[F.max(c).alias(c) for c in constant_cols],
                *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
            )
        )

        block_window = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy("_hour")
        hour = F.col("_hour")
        step = F.col("_step")
        empty_after = F.col("_empty_after")
        window_columns = {
            name: F.first(name).over(block_window) for name in constant_cols
        }
        window_columns["_empty_before"] = hour - F.lag(hour).over(block_window) - 1
        window_columns["_empty_after"] = F.coalesce(
            F.lead(hour).over(block_window) - hour - 1, F.lit(0)
        )
        value_columns = {name: F.when(step == 0, F.col(name)) for name in aggregates}
        has_both_neighbours = (F.col("_empty_before") == 0) & (empty_after == 0)
        is_single_hour_gap = (step == 1) & (empty_after == 1)
        for name in interpolate:
            previous_col = f"_previous_{name}"
            next_col = f"_next_{name}"
            window_columns |= {
                previous_col: F.lag(name).over(block_window),
                next_col: F.lead(name).over(block_window),
            }
            previous_value = F.when(has_both_neighbours, F.col(previous_col)).when(
                is_single_hour_gap, F.col(name)
            )
            value_columns[name] = F.coalesce(
                value_columns[name], (previous_value + F.col(next_col)) / 2
            )
        return (
            hourly.withColumns(window_columns)
            .withColumn("_step", F.explode(F.sequence(F.lit(0), empty_after)))
            .withColumns({self.time: from_epoch_hour(hour + step), **value_columns})
            .select(*self.keys, BLOCK_COLUMN, self.time, *constant_cols, *aggregates)
        )

    def _block_of(self, hour: Column) -> Column:
        return F.floor(hour / self.size)

    def _end_hours(self, spans: DataFrame, constant_cols: Sequence[str]) -> DataFrame:
        first_hour = to_epoch_hour("first_hour")
        last_hour = to_epoch_hour("last_hour")
        block_start = F.col(BLOCK_COLUMN) * self.size
        boundary_hours = F.array(
            F.greatest(first_hour, block_start - self.before),
            F.least(last_hour, block_start + self.size - 1 + self.after),
        )
        blocks = spans.withColumn(
            BLOCK_COLUMN,
            F.explode(
                F.sequence(self._block_of(first_hour), self._block_of(last_hour))
            ),
        )
        return blocks.select(
            *self.keys,
            BLOCK_COLUMN,
            *constant_cols,
            F.explode(boundary_hours).alias("_hour"),
        )


def explode_hours(spans: DataFrame, time_col: str = "hour_utc") -> DataFrame:
    """Explode each row of ``spans`` into one row per hour from its ``first_hour`` to its ``last_hour``.

    Spans are split into chunks that are repartitioned before being exploded. The partition count is explicit because
    the chunks are small, and Spark would otherwise coalesce them into a single task that generates every row.
    """
    last_hour = to_epoch_hour("last_hour")
    chunks = spans.withColumn(
        "_start",
        F.explode(
            F.sequence(to_epoch_hour("first_hour"), last_hour, F.lit(BLOCK_HOURS))
        ),
    )
    return (
        chunks.repartition(spans.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "_hour",
            F.explode(
                F.sequence(
                    "_start", F.least(last_hour, F.col("_start") + BLOCK_HOURS - 1)
                )
            ),
        )
        .select(*spans.columns, from_epoch_hour("_hour").alias(time_col))
    )
