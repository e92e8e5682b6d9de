"""Model and registry queries over a snapshot directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.features.table import build_features
from morrowatt.features.training import TrainingSet, select_usable_rows
from morrowatt.models import heating
from morrowatt.models.registry import (
    ZONE_VERSION_KEY,
    get_current_runs,
    get_recent_entries,
    get_serving_status,
)
from morrowatt.models.spec import ModelSpec
from morrowatt.runtime import run_concurrently, create_scratch_dir
from morrowatt.sources import schemas
from morrowatt.sources.lake import (
    SNAPSHOT_LIBRARY_VERSION,
    SNAPSHOT_SIGNATURE,
    SNAPSHOT_TIME,
    Lake,
)
from morrowatt.warehouse.marts import ZONE_HOUR_KEYS, Marts, build_day_ahead_temperature


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's base load and its additional demand in megawatts per heating degree."""
    return heating.fit_heating_regressions(_load_usable_rows(spark, data_dir))


def tune_heating_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temperature below which heating drives each zone's demand, as an alternative to the fixed 15 degrees."""
    return heating.find_best_thresholds(_load_usable_rows(spark, data_dir))


def _load_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_usable_rows(build_features(Marts.derive(Lake(spark, data_dir))))


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(_load_usable_rows(spark, data_dir))
