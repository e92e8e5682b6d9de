"""Temperature features, computed once per area and shared by all zones in that area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.functions.clock import local_date, utc_hour
from morrowatt.operators.blocks import BLOCK_COLUMN, HourBlocks
from morrowatt.operators.windows import with_exponential_mean
from morrowatt.warehouse.marts import AREA_HOUR_KEYS

WEATHER_FEATURES = (
    "temperature_c",
    "temp_day_mean",
    "temp_smooth",
    "heating_degrees",
    "cooling_degrees",
)

# Buildings take days to cool down, so heating uses the smoothed temperature. Cooling uses the hourly temperature.
SMOOTHING_HALF_LIFE = 48
HEATING_THRESHOLD_C = 15.0
COOLING_THRESHOLD_C = 22.0


def heating_degrees() -> Column:
    """Return the degrees by which ``temp_smooth`` is below the heating threshold, clipped at zero."""
    return _clip_at_zero(HEATING_THRESHOLD_C - F.col("temp_smooth"))


def with_heating_cooling_degrees(df: DataFrame) -> DataFrame:
    """Add ``heating_degrees`` and ``cooling_degrees``."""
    cooling_degrees = _clip_at_zero(F.col("temperature_c") - COOLING_THRESHOLD_C)
    return df.withColumns(
        {"heating_degrees": heating_degrees(), "cooling_degrees": cooling_degrees}
    )


def with_smoothed_temperature(
    df: DataFrame,
    blocks: HourBlocks,
    temperature_col: str,
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``temp_smooth``, an exponential moving average, and ``n_readings``, its observation count.

    ``df`` must already be split into blocks, as by :meth:`HourBlocks.spread`.
    """
    return with_exponential_mean(
        df,
        blocks,
        temperature_col,
        half_life=SMOOTHING_HALF_LIFE,
        mean_as="temp_smooth",
        count_as="n_readings",
        resume_from=resume_from,
    )


def compute_area_temperature_averages(
    temperature: DataFrame, spans: DataFrame
) -> DataFrame:
    """Compute each area's hourly, local-day mean and smoothed temperature over the time range of its zones."""
    blocks = HourBlocks(["area_id"], before=24, after=24)
    area_spans = (
        spans.filter(F.col("area_id").isNotNull())
        .groupBy("area_id")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
        )
    )
    hour_aligned_df = temperature.filter(F.col("hour_utc") == utc_hour("hour_utc"))
    hourly_df = blocks.resample(
        hour_aligned_df, area_spans, {"temperature_c": F.max("temperature_c")}
    )
    day_window = Window.partitionBy("area_id", BLOCK_COLUMN, local_date("hour_utc"))
    day_mean_df = hourly_df.withColumn(
        "temp_day_mean", F.avg("temperature_c").over(day_window)
    )
    return blocks.gather(
        with_smoothed_temperature(day_mean_df, blocks, "temperature_c")
    )


def with_weather_features(
    hourly_df: DataFrame, temperature: DataFrame, spans: DataFrame
) -> DataFrame:
    """Join the weather features on ``area_id`` and ``hour_utc``. The input rows must lie within ``spans``."""
    return with_heating_cooling_degrees(
        hourly_df.join(
            compute_area_temperature_averages(temperature, spans).drop("n_readings"),
            AREA_HOUR_KEYS,
            "left",
        )
    )


def _clip_at_zero(value: Column) -> Column:
    """Replace negative values with zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)
