"""Data quality queries over a snapshot directory. A check passes if it returns no rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.functions.clock import utc_hour
from morrowatt.quality import weather
from morrowatt.runtime import create_scratch_dir
from morrowatt.sources.drift import union_by_name
from morrowatt.sources.lake import SNAPSHOT_TIME, Lake
from morrowatt.warehouse.marts import Marts, load_hourly_grid
from morrowatt.warehouse.staging import (
    Staged,
    load_city_temperatures,
    load_measurement_keys,
    load_measurement_versions,
    deduplicate_measurements,
)


def temperature_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cities cause gaps in their area's temperature, and how many of their readings have a misspelled name."""
    lake = Lake(spark, data_dir)
    return weather.summarize_weather_gaps(
        load_city_temperatures(lake), lake.cities.read()
    )
