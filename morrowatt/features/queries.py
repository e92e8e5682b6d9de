"""Feature queries over a snapshot directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.features import table
from morrowatt.features.calendar import (
    CALENDAR_FEATURES,
    build_day_calendar,
    with_calendar_features,
)
from morrowatt.features.demand import LOOK_BACK_HOURS
from morrowatt.features.training import TrainingSet, recency_weight, select_usable_rows
from morrowatt.features.weather import WEATHER_FEATURES, with_weather_features
from morrowatt.forecasts.log import ISSUE_KEY
from morrowatt.functions.clock import local_today, start_of_day, target_day_bounds
from morrowatt.operators.blocks import explode_hours, compute_series_spans
from morrowatt.runtime import materialize
from morrowatt.sources.lake import SNAPSHOT_TIME, Lake
from morrowatt.warehouse.marts import (
    ZONE_HOUR_KEYS,
    Marts,
    load_area_temperature,
    with_area_id,
)
from morrowatt.warehouse.staging import load_measurement_keys


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each zone's demand and temperature on a continuous hourly axis that includes the forecast horizon."""
    return table.build_aligned_series(Marts.derive(Lake(spark, data_dir)))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return public holidays, bridge days and DST transitions for the measured years, plus one year on each side."""
    days = build_day_calendar(
        load_measurement_keys(Lake(spark, data_dir)), "date_heure"
    )
    return days.select(
        "day", "dow", "is_holiday", "is_bridge", "is_weekend_or_holiday", "day_hours"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return local hour, day-of-week, seasonality and holiday features per zone and hour."""
    lake = Lake(spark, data_dir)
    zone_hours = explode_hours(_get_spans_from_raw(lake, load_area_temperature(lake)))
    return with_calendar_features(zone_hours).select(
        *ZONE_HOUR_KEYS, "local_day", *CALENDAR_FEATURES
    )


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean and smoothed temperature, and heating and cooling degrees, per zone and hour."""
    lake = Lake(spark, data_dir)
    temperature = materialize(load_area_temperature(lake), "temperature")
    spans = materialize(_get_spans_from_raw(lake, temperature), "spans")
    return with_weather_features(explode_hours(spans), temperature, spans).select(
        *ZONE_HOUR_KEYS, *WEATHER_FEATURES
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged demand and the trailing 7-day demand level per zone and hour."""
    marts = Marts.derive(Lake(spark, data_dir))
    return table.build_lagged_axis(
        marts.grid, table.materialize_zone_spans(marts)
    ).select(
        *ZONE_HOUR_KEYS,
        "lag_48h",
        "lag_168h",
        "level_7d",
        "lag_48h_rel",
        "lag_168h_rel",
        "lag_48h_was_off",
        "lag_168h_was_off",
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target, the demand level and all 18 features per zone and hour."""
    return table.build_features(Marts.derive(Lake(spark, data_dir)))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable rows with their label, train/holdout split and weights for the candidate and final fits."""
    dataset = TrainingSet.of(
        select_usable_rows(feature_table(spark, data_dir)).select(
            *ZONE_HOUR_KEYS, "label"
        )
    )
    train_set, _ = dataset.split()
    is_train = F.col("hour_utc") < start_of_day(dataset.holdout_start)
    return dataset.rows.withColumns(
        {
            "split": F.when(is_train, "train").otherwise("holdout"),
            "candidate_weight": F.when(is_train, recency_weight(train_set.newest)),
            "final_weight": recency_weight(dataset.newest),
        }
    )


def check_features_complete(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check whether each zone has all model inputs for tomorrow, and list any that are missing."""
    issue_date = local_today(now)
    look_back_start = target_day_bounds(issue_date)[0] - timedelta(
        hours=LOOK_BACK_HOURS
    )
    marts = Marts.derive(Lake(spark, data_dir), since=F.lit(look_back_start))
    return table.compute_feature_completeness(
        table.build_target_day_features(marts, issue_date), marts.zones, issue_date
    )


def _get_spans_from_raw(lake: Lake, temperature: DataFrame) -> DataFrame:
    """Compute zone spans from the raw measurement timestamps, which avoids building the hourly grid table."""
    measurement_spans = with_area_id(
        compute_series_spans(load_measurement_keys(lake), ["zone_id"], "date_heure"),
        lake.zones.read(),
    )
    return table.compute_zone_spans(
        measurement_spans.withColumn(
            "hour_utc", F.explode(F.array("first_hour", "last_hour"))
        ),
        temperature,
    )
