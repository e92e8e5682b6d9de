"""Lag and rolling features derived from each zone's demand history.

Tomorrow's forecast is issued before today is over, so 48 hours is the shortest lag available for every target hour.
Lags are measured in elapsed hours and are unaffected by daylight saving time (DST) transitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.features.calendar import with_calendar_features
from morrowatt.operators.blocks import BLOCK_COLUMN, HourBlocks
from morrowatt.operators.windows import with_trailing_mean

DEMAND_FEATURES = (
    "lag_48h",
    "lag_168h",
    "lag_48h_rel",
    "lag_168h_rel",
    "lag_48h_was_off",
    "lag_168h_was_off",
)

AVAILABILITY_LAG_HOURS = 48
WEEK_HOURS = 168
LEVEL_MIN_HOURS = 150
LOOK_BACK_HOURS = AVAILABILITY_LAG_HOURS + WEEK_HOURS - 1
LOOK_BACK_DAYS = math.ceil(LOOK_BACK_HOURS / 24)


def with_demand_level(hourly_df: DataFrame, blocks: HourBlocks) -> DataFrame:
    """Add ``level_7d``, the mean demand over the latest available week, and ``n_hours``, its observation count."""
    rolling_mean_df = with_trailing_mean(
        hourly_df,
        blocks,
        "consumption_mw",
        hours=WEEK_HOURS,
        delay=AVAILABILITY_LAG_HOURS,
        mean_as="level_7d",
        count_as="n_hours",
    )
    return rolling_mean_df.withColumn(
        "level_7d", F.when(F.col("n_hours") >= LEVEL_MIN_HOURS, F.col("level_7d"))
    )


def with_demand_features(
    series_df: DataFrame, keys: Sequence[str] = ("zone_id",), tasks: int | None = None
) -> DataFrame:
    """Add the demand level and the calendar and demand features. Each input series must have a row for every hour."""
    blocks = HourBlocks(keys, before=LOOK_BACK_HOURS)
    num_partitions_arg = [] if tasks is None else [tasks]
    hourly_df = with_calendar_features(
        blocks.spread(series_df).repartition(*num_partitions_arg, *keys, BLOCK_COLUMN)
    )
    lag_cols, ratio_cols = {}, {}
    for lag in (AVAILABILITY_LAG_HOURS, WEEK_HOURS):
        lag_cols[f"lag_{lag}h"] = F.lag("consumption_mw", lag).over(blocks.window)
        lag_cols[f"lag_{lag}h_was_off"] = F.lag("is_weekend_or_holiday", lag).over(
            blocks.window
        )
        ratio_cols[f"lag_{lag}h_rel"] = F.try_divide(f"lag_{lag}h", "level_7d")
    return (
        blocks.gather(with_demand_level(hourly_df.withColumns(lag_cols), blocks))
        .withColumns(ratio_cols)
        .drop("n_hours")
    )
