"""Staging and warehouse queries over a snapshot directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from morrowatt.runtime import run_concurrently, create_scratch_dir
from morrowatt.sources.lake import SNAPSHOT_TIME, Lake
from morrowatt.warehouse.marts import (
    ZONE_HOUR_KEYS,
    build_day_ahead_temperature,
    load_area_temperature,
    load_hourly_grid,
)
from morrowatt.warehouse.staging import (
    load_city_temperatures,
    load_measurement_versions,
    deduplicate_measurements,
)

MIN_CHANGE_MW = 1e-6


def stage_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed measurements, deduplicated to the highest-priority version per zone and timestamp."""
    return deduplicate_measurements(load_measurement_versions(Lake(spark, data_dir)))


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one temperature per city and hour: the observation if available, otherwise the latest forecast."""
    return load_city_temperatures(Lake(spark, data_dir))


def area_temperature_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's weighted mean temperature for the hours in which all its cities have a reading."""
    return load_area_temperature(Lake(spark, data_dir))


def temperature_as_issued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's hourly temperature forecast as of the previous day."""
    lake = Lake(spark, data_dir)
    return build_day_ahead_temperature(
        lake.weather_forecasts.read(), lake.cities.read()
    )
