"""Dashboard and analysis queries over a snapshot directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.forecasts.log import with_actuals
from morrowatt.models.registry import get_current_runs, get_serving_status
from morrowatt.reporting import analyses
from morrowatt.runtime import create_scratch_dir
from morrowatt.sources.lake import (
    SNAPSHOT_LIBRARY_VERSION,
    SNAPSHOT_SIGNATURE,
    SNAPSHOT_TIME,
    Lake,
)
from morrowatt.sources.reports import write_report
from morrowatt.warehouse.marts import (
    DEMAND_COLUMNS,
    Marts,
    load_hourly_grid,
    with_temperature,
)
from morrowatt.warehouse.staging import Staged


def revision_gap_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly difference between consolidated consumption and the real-time values it replaces."""
    lake = Lake(spark, data_dir)
    history_df, realtime_df = (
        table.read(numbers=["consommation"])
        for table in (lake.grid_history, lake.grid_realtime)
    )
    return analyses.compute_revision_deltas(history_df, realtime_df)


def benchmark_bias_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark error against definitive, consolidated and real-time demand."""
    return analyses.compute_benchmark_error_by_version(
        load_hourly_grid(Lake(spark, data_dir))
    )


def weather_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of stored weather forecasts against observations, per city and lead time in days."""
    lake = Lake(spark, data_dir)
    return analyses.compute_weather_forecast_error(
        lake.weather_archive.read(), lake.weather_forecasts.read()
    )


def production_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly energy by source, renewable share and carbon intensity for each zone."""
    return analyses.compute_production_mix(load_hourly_grid(Lake(spark, data_dir)))


def coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness, granularity and revision status of the hourly data, per zone and month."""
    marts = Marts.unstored(Lake(spark, data_dir))
    return analyses.compute_coverage(with_temperature(marts.grid, marts.temperature))
