"""Queries that backfill a streaming job from a snapshot into scratch space and return its output table.

Streaming inputs are read from ``feed_dir`` if provided. Each micro-batch consists of whole files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from morrowatt.runtime import create_scratch_dir
from morrowatt.sources.lake import SNAPSHOT_TIME, Lake
from morrowatt.streaming.forecasts import FreezeActualsJob, PublishOnceJob
from morrowatt.streaming.measurements import (
    FeedGapDetectionJob,
    HourlyConsumptionJob,
    RealtimeUpsert,
    RollingLevelJob,
)
from morrowatt.streaming.weather import AreaTemperatureJob, TemperatureSmoothingJob


def stream_realtime_upsert(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Return the real-time table after upserting a stream of overlapping, out-of-order downloads."""
    job = RealtimeUpsert(spark, create_scratch_dir(spark, "stream")).starting_from(
        Lake(spark, data_dir).grid_realtime
    )
    measures = ("consommation", "prevision_j1", "eolien", "hydraulique_fil_eau_eclusee")
    return job.backfill(feed_dir or data_dir).select(
        "zone_id", "date_heure", "row_id", "fetched_at", *measures
    )


def stream_hourly_consumption(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Compute hourly demand from a stream, replacing real-time values with final versions whenever they arrive."""
    return HourlyConsumptionJob(spark, create_scratch_dir(spark, "stream")).backfill(
        feed_dir or data_dir
    )


def stream_rolling_level(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Compute each zone's rolling seven-day demand level from the real-time feed."""
    return RollingLevelJob(spark, create_scratch_dir(spark, "stream")).backfill(
        feed_dir or data_dir
    )


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Detect gaps of more than six hours in each zone's real-time feed."""
    return FeedGapDetectionJob(
        spark, create_scratch_dir(spark, "stream"), clock=lambda: now
    ).backfill(feed_dir or data_dir)


def stream_area_temperature(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Compute area temperatures from a stream of JSON weather payloads, with observations replacing forecasts."""
    cities_df = Lake(spark, data_dir).cities.read()
    return AreaTemperatureJob(
        spark, create_scratch_dir(spark, "stream"), cities_df
    ).backfill(feed_dir or data_dir)


def stream_temperature_smoothing(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Incrementally compute each city's smoothed temperature and heating degrees as observations arrive."""
    return TemperatureSmoothingJob(spark, create_scratch_dir(spark, "stream")).backfill(
        feed_dir or data_dir
    )


def stream_publish_once(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Publish one issue per zone and day from a stream of forecast submissions, with repairs taking precedence."""
    return PublishOnceJob(spark, create_scratch_dir(spark, "stream")).backfill(
        feed_dir or data_dir
    )


def stream_freeze_actuals(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Score unscored forecasts against the first actual published for their hour in the download stream."""
    forecast_log = Lake(spark, data_dir).forecast_log
    return FreezeActualsJob(
        spark, create_scratch_dir(spark, "stream"), forecast_log
    ).backfill(feed_dir or data_dir)
