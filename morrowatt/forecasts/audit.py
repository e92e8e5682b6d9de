"""Audits of the forecast log: completeness, error breakdowns, data revisions, input drift and model versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.forecasts.log import ISSUE_KEY, TARGET_KEY
from morrowatt.forecasts.scoring import forecast_columns_by_method
from morrowatt.functions import metrics
from morrowatt.functions.clock import (
    from_epoch_hour,
    to_epoch_hour,
    local_date,
    local_day_hours,
    local_hour,
    local_midnight,
    local_month,
    zero_pad_two_digits,
)
from morrowatt.functions.holidays import with_day_flags
from morrowatt.models.registry import with_due_run
from morrowatt.warehouse.staging import REAL_TIME


def compute_issue_coverage(forecast_log: DataFrame) -> DataFrame:
    """Compare each issue's logged hours with the 23, 24 or 25 hours expected for the next local day."""
    target_day = F.date_add("issue_date", 1)
    first_hour = local_midnight(target_day)
    expected_hours = local_day_hours(target_day)
    issue_counts = forecast_log.groupBy(*ISSUE_KEY).agg(
        F.count("*").alias("logged_hours"),
        F.count_if(local_date("target_hour_utc") == target_day).alias("_on_day"),
    )
    return issue_counts.select(
        *ISSUE_KEY,
        first_hour.alias("first_hour_utc"),
        from_epoch_hour(to_epoch_hour(first_hour) + expected_hours - 1).alias(
            "last_hour_utc"
        ),
        expected_hours.alias("expected_hours"),
        "logged_hours",
        (expected_hours - F.col("_on_day")).alias("missing_hours"),
        (F.col("logged_hours") - F.col("_on_day")).alias("extra_hours"),
    )


def compute_errors_by_time_of_week(forecast_log: DataFrame) -> DataFrame:
    """Aggregate each zone's errors by day type and local hour, with subtotals labelled ``all``."""
    flagged_df = with_day_flags(
        forecast_log.filter(F.col("actual_mw") != 0).withColumn(
            "day", local_date("target_hour_utc")
        ),
        "day",
    )
    day_type = (
        F.when(F.col("is_holiday") == 1, "holiday")
        .when(F.col("is_bridge") == 1, "bridge")
        .when(F.col("is_weekend_or_holiday") == 1, "weekend")
        .otherwise("workday")
    )
    model_error = metrics.error("forecast_mw", "actual_mw")
    naive_error = metrics.error("naive_mw", "actual_mw")
    pct_errors = {
        "model_mape": metrics.percentage_error("forecast_mw", "actual_mw"),
        "naive_mape": metrics.percentage_error("naive_mw", "actual_mw"),
        "model_bias_pct": F.try_divide(100 * model_error, "actual_mw"),
    }
    hour_label = zero_pad_two_digits(local_hour("target_hour_utc"))
    partial_sums = flagged_df.groupBy(
        "zone_id", day_type.alias("day_type"), hour_label.alias("local_hour")
    ).agg(
        F.count("*").alias("hours"),
        F.count_if(F.abs(model_error) < F.abs(naive_error)).alias("model_wins"),
        *[F.sum(error).alias(name) for name, error in pct_errors.items()],
    )
    group_keys = ("zone_id", "day_type", "local_hour")
    return (
        partial_sums.groupingSets(
            [
                group_keys,
                ("zone_id", "day_type"),
                ("zone_id", "local_hour"),
                ("zone_id",),
            ],
            *group_keys,
        )
        .agg(
            F.sum("hours").alias("hours"),
            *[(F.sum(name) / F.sum("hours")).alias(name) for name in pct_errors],
            F.sum("model_wins").alias("model_wins"),
        )
        .fillna("all", ["day_type", "local_hour"])
    )


def compute_peak_errors(forecast_log: DataFrame) -> DataFrame:
    """Compute the daily peak's magnitude and timing errors for each issue whose target day has complete actuals."""
    target_day = F.date_add("issue_date", 1)

    def peak_hour(value_col: str) -> Column:
        return F.min(F.struct(-F.col(value_col), "target_hour_utc"))["target_hour_utc"]

    return (
        forecast_log.filter(local_date("target_hour_utc") == target_day)
        .groupBy(*ISSUE_KEY)
        .agg(
            F.count("actual_mw").alias("_measured"),
            F.max("actual_mw").alias("actual_peak_mw"),
            F.max("forecast_mw").alias("forecast_peak_mw"),
            F.try_divide(
                100 * (F.max("forecast_mw") - F.max("actual_mw")), F.max("actual_mw")
            ).alias("peak_error_pct"),
            peak_hour("actual_mw").alias("actual_peak_hour"),
            (
                to_epoch_hour(peak_hour("forecast_mw"))
                - to_epoch_hour(peak_hour("actual_mw"))
            ).alias("hours_late"),
        )
        .filter(F.col("_measured") == local_day_hours(target_day))
        .drop("_measured")
    )


def compute_error_quantiles(forecast_log: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 hourly percentage errors across zones, by method, per month and overall."""
    error_cols = [
        metrics.percentage_error(forecast_col, "actual_mw").alias(method)
        for method, forecast_col in forecast_columns_by_method().items()
    ]
    return (
        forecast_log.filter(F.col("actual_mw") != 0)
        .select(
            F.explode(F.array(local_month("target_hour_utc"), F.lit("all"))).alias(
                "period"
            ),
            *error_cols,
        )
        .unpivot("period", None, "method", "error")
        .filter(F.col("error").isNotNull())
        .groupBy("method", "period")
        .agg(
            F.count("*").alias("n"),
            *metrics.approx_quantiles("error", p50=0.5, p90=0.9, p99=0.99),
        )
    )


def compute_revision_effect(forecast_log: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute each zone's MAPE against both the frozen actuals and the consolidated values that superseded them."""
    revised_actuals = grid.filter(
        (F.col("nature_rank") < REAL_TIME) & (F.col("consumption_mw") != 0)
    ).select("zone_id", F.col("hour_utc").alias("target_hour_utc"), "consumption_mw")
    forecast_cols = forecast_columns_by_method()
    mape_aggs = [
        metrics.mape(forecast_cols[method], actual_col).alias(
            f"{method}_{version}_mape"
        )
        for method in ("model", "benchmark")
        for version, actual_col in (
            ("frozen", "actual_mw"),
            ("revised", "consumption_mw"),
        )
    ]
    revision_pct = metrics.bias_pct("consumption_mw", "actual_mw").alias("revision_pct")
    joined_df = forecast_log.filter(F.col("actual_mw") != 0).join(
        revised_actuals, TARGET_KEY
    )
    return joined_df.groupBy("zone_id").agg(
        F.count("*").alias("hours"), revision_pct, *mape_aggs
    )


def compute_input_drift(forecast_log: DataFrame, features: DataFrame) -> DataFrame:
    """Compute, per issue, the drift between the current weekly lag and temperature and those used at forecast time."""
    current_features = features.select(
        "zone_id",
        F.col("hour_utc").alias("target_hour_utc"),
        "lag_168h",
        F.col("temperature_c").alias("_temperature"),
    )
    input_specs = (
        ("lag", "mw", "lag_168h", "naive_mw"),
        ("temperature", "c", "_temperature", "temperature_c"),
    )
    drift_aggs = []
    for name, unit, current_col, logged_col in input_specs:
        drift_aggs += [
            F.count(current_col).alias(f"{name}_pairs"),
            F.avg(metrics.error(current_col, logged_col)).alias(f"{name}_shift_{unit}"),
            metrics.mae(current_col, logged_col).alias(f"{name}_mae_{unit}"),
        ]
    return (
        forecast_log.join(current_features, TARGET_KEY, "left")
        .groupBy(*ISSUE_KEY)
        .agg(F.count("*").alias("hours"), *drift_aggs)
    )


def compute_version_performance(forecast_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each served version's live and holdout MAPE, and count rows served when it was not the expected version."""
    version_keys = ["zone_id", "model_version"]
    pct_error = metrics.percentage_error("forecast_mw", "actual_mw")
    issue_stats = forecast_log.groupBy(*version_keys, "issue_date", "issued_at").agg(
        F.count("*").alias("n_rows"),
        F.count(pct_error).alias("scored_rows"),
        F.sum(pct_error).alias("error_sum"),
    )
    is_expected_version = F.col("due.version").eqNullSafe(F.col("model_version"))
    holdout_scores = (
        runs.filter("passed")
        .groupBy("zone_id", F.col("version").alias("model_version"))
        .agg(F.max_by("model_mape", "run_id").alias("holdout_mape"))
    )
    return (
        with_due_run(issue_stats, runs)
        .join(holdout_scores, version_keys, "left")
        .groupBy(*version_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("issue_date").alias("first_issue_date"),
            F.max("issue_date").alias("last_issue_date"),
            F.sum("scored_rows").alias("scored_rows"),
            F.try_divide(F.sum("error_sum"), F.sum("scored_rows")).alias("live_mape"),
            F.max("holdout_mape").alias("holdout_mape"),
            F.sum(F.when(is_expected_version, 0).otherwise(F.col("n_rows"))).alias(
                "off_version_rows"
            ),
        )
    )
