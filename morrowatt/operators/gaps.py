"""Gap detection and sessionization for time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.functions.clock import from_epoch_hour, to_epoch_hour, hours_between
from morrowatt.operators.blocks import BLOCK_COLUMN, BLOCK_HOURS


def find_hour_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str = "hour_utc"
) -> DataFrame:
    """Return the ranges of consecutive missing hours within each series, as ``first_hour``, ``last_hour`` and ``hours``.

    Gaps within a block are found from that block's hours, and gaps between blocks from their first and last hours.
    """

    def gap_between(previous_hour: Column, next_hour: Column) -> Column:
        return F.struct(
            (previous_hour + 1).alias("first"), (next_hour - 1).alias("last")
        )

    def drop_empty_gaps(gaps: Column) -> Column:
        return F.filter(gaps, lambda gap: gap["first"] <= gap["last"])

    hour = to_epoch_hour(time_col)
    block_hours = F.col("_hours")
    blocks = (
        df.groupBy(*keys, F.floor(hour / BLOCK_HOURS).alias(BLOCK_COLUMN))
        .agg(F.sort_array(F.collect_set(hour)).alias("_hours"))
        .select(
            *keys,
            F.array_min(block_hours).alias("_first"),
            F.array_max(block_hours).alias("_last"),
            drop_empty_gaps(
                F.zip_with(
                    block_hours, F.slice(block_hours, 2, BLOCK_HOURS), gap_between
                )
            ).alias("_inside"),
        )
    )
    gap_to_next_block = gap_between(
        F.col("_last"),
        F.lead("_first").over(Window.partitionBy(*keys).orderBy("_first")),
    )
    return (
        blocks.withColumn(
            "_holes", drop_empty_gaps(F.array_append("_inside", gap_to_next_block))
        )
        .select(*keys, F.inline("_holes"))
        .select(
            *keys,
            from_epoch_hour("first").alias("first_hour"),
            from_epoch_hour("last").alias("last_hour"),
            (F.col("last") - F.col("first") + 1).alias("hours"),
        )
    )


def find_activity_runs(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_hours: int,
    known_runs: DataFrame | None = None,
) -> DataFrame:
    """Sessionize each series into runs, from ``run_start`` to ``run_end``, with no gap longer than ``max_gap_hours``.

    For incremental updates, pass the previous result as ``known_runs``; events may arrive in any order. Events are
    pre-aggregated into time buckets of ``max_gap_hours``, which is safe because no longer gap fits inside a bucket.
    """
    time_bucket = F.floor(to_epoch_hour(time_col) / max_gap_hours)
    runs = events.groupBy(*keys, time_bucket).agg(
        F.min(time_col).alias("run_start"), F.max(time_col).alias("run_end")
    )
    runs = runs.select(*keys, "run_start", "run_end")
    if known_runs is not None:
        runs = runs.unionByName(known_runs)
    series_window = Window.partitionBy(*keys).orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "_resumes", hours_between(max_previous_end, "run_start") > max_gap_hours
        )
        .withColumn("_run", F.count_if("_resumes").over(series_window))
        .groupBy(*keys, "_run")
        .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"))
        .drop("_run")
    )
