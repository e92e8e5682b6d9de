"""Forecast and track-record queries over a snapshot directory. Queries that modify the log use a working copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.features.demand import LOOK_BACK_HOURS
from morrowatt.features.table import build_lagged_axis, materialize_zone_spans
from morrowatt.forecasts import audit, scoring
from morrowatt.forecasts.log import (
    FROZEN_COLUMN_SOURCES,
    LOG_KEY,
    persist_actuals,
    publish,
    with_actuals,
)
from morrowatt.functions.clock import (
    from_epoch_hour,
    to_epoch_hour,
    local_month,
    local_today,
)
from morrowatt.models.registry import get_current_runs
from morrowatt.models.spec import ModelSpec
from morrowatt.operators.blocks import compute_series_spans, compute_num_partitions
from morrowatt.operators.pruning import min_timestamp_literal
from morrowatt.runtime import run_concurrently
from morrowatt.sources import schemas
from morrowatt.sources.lake import SNAPSHOT_TIME, Lake
from morrowatt.warehouse.marts import Marts, load_hourly_grid, with_temperature
from morrowatt.warehouse.staging import load_measurement_keys


def publish_forecasts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the submitted forecasts to the log and return the full log."""
    snapshot = Lake(spark, data_dir)
    lake = snapshot.working_copy("forecast_log")
    publish(
        lake.forecast_log,
        snapshot.forecast_batches.read(),
        f"{lake.reports_dir}/replaced_issues",
    )
    return lake.forecast_log.read().drop("was_repair", "earlier_repair")


def freeze_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze the measured values in the log and return the full log, flagging rows whose actual was just filled."""
    snapshot = Lake(spark, data_dir)
    log = snapshot.working_copy("forecast_log").forecast_log
    filled_rows = persist_actuals(log, _load_grid_for_log(snapshot))
    return (
        log.read()
        .join(filled_rows.select(*LOG_KEY, "newly_frozen"), LOG_KEY, "left")
        .select(
            *LOG_KEY,
            "forecast_mw",
            "benchmark_mw",
            "naive_mw",
            "model_version",
            *FROZEN_COLUMN_SOURCES,
            "newly_frozen",
        )
        .fillna(False, "newly_frozen")
    )


def trailing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's live forecast error over its last 7, last 30 and all scored days."""
    lake = Lake(spark, data_dir)
    daily_scores = scoring.compute_daily_scores(
        with_actuals(lake.forecast_log.read(), _load_grid_for_log(lake))
    )
    return scoring.build_score_history(daily_scores).select(
        "zone_id", F.inline("trailing")
    )


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE, MAE and bias of the published forecasts, the naive forecast and the benchmark, per zone."""
    return scoring.compute_scores_by_method(_load_scoring_rows(Lake(spark, data_dir)))


def monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE of all three methods per zone and local month, with the data version used for scoring."""
    month = local_month("target_hour_utc").alias("month")
    scores = (
        _load_scoring_rows(Lake(spark, data_dir))
        .groupBy("zone_id", month)
        .agg(*scoring.score_aggregates())
    )
    return scores.select(
        "zone_id",
        "month",
        "hours",
        "realtime_hours",
        F.col("model.mape").alias("model_mape"),
        F.col("naive_last_week.mape").alias("naive_mape"),
        F.col("benchmark.mape").alias("benchmark_mape"),
        scoring.data_version(),
    )


def naive_baseline_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the "same hour last week" baseline per zone and local day over the full history."""
    lake = Lake(spark, data_dir)
    num_partitions = compute_num_partitions(
        compute_series_spans(load_measurement_keys(lake), ["zone_id"], "date_heure")
    )
    return scoring.compute_naive_daily_scores(load_hourly_grid(lake), num_partitions)


def check_issue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each published issue covers exactly the next local day."""
    return audit.compute_issue_coverage(Lake(spark, data_dir).forecast_log.read())


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the published forecasts go wrong, by kind of day and local hour, with subtotals."""
    return audit.compute_errors_by_time_of_week(
        Lake(spark, data_dir).forecast_log.read()
    )


def peak_accuracy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's error in the magnitude and hour of the next day's peak, the dashboard's headline metric."""
    return audit.compute_peak_errors(Lake(spark, data_dir).forecast_log.read())


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of hourly percentage errors across all zones, by method and month."""
    return audit.compute_error_quantiles(Lake(spark, data_dir).forecast_log.read())


def frozen_versus_revised_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the scores would change if frozen actuals were replaced by consolidated ones."""
    lake = Lake(spark, data_dir)
    return audit.compute_revision_effect(
        lake.forecast_log.read(), _load_grid_for_log(lake)
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inputs logged with each issue against the values currently used for training."""
    lake = Lake(spark, data_dir)
    first_target_hour = to_epoch_hour(
        min_timestamp_literal(lake.forecast_log.read(), "target_hour_utc")
    )
    marts = Marts.derive(
        lake, since=from_epoch_hour(first_target_hour - LOOK_BACK_HOURS)
    )
    lagged = build_lagged_axis(marts.grid, materialize_zone_spans(marts))
    return audit.compute_input_drift(
        lake.forecast_log.read(), with_temperature(lagged, marts.temperature)
    )


def _load_grid_for_log(lake: Lake) -> DataFrame:
    """Load the hourly grid table from the log's first target hour, as the log spans months and the history years."""
    return load_hourly_grid(
        lake,
        since=min_timestamp_literal(
            lake.forecast_log.read_or_empty(), "target_hour_utc"
        ),
    )


def _load_scoring_rows(lake: Lake) -> DataFrame:
    return scoring.join_current_demand(
        lake.forecast_log.read(), _load_grid_for_log(lake)
    )
