"""Analyses of grid and weather data: revisions, coverage, production mix and forecast accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.functions import metrics
from morrowatt.functions.clock import local_month, utc_date, utc_month
from morrowatt.operators.pruning import min_timestamp_literal
from morrowatt.warehouse.staging import CONSOLIDATED, DEFINITIVE, REAL_TIME

PRODUCTION_COLUMNS = (
    "nuclear_mw",
    "wind_mw",
    "solar_mw",
    "hydro_mw",
    "gas_mw",
    "coal_oil_mw",
    "bioenergy_mw",
)
RENEWABLE_COLUMNS = ("wind_mw", "solar_mw", "hydro_mw", "bioenergy_mw")


def compute_revision_deltas(history_df: DataFrame, realtime_df: DataFrame) -> DataFrame:
    """Compare historical and real-time consumption at matching timestamps, per zone and local month."""

    def get_latest_consumption(df: DataFrame, output_col: str) -> DataFrame:
        valid_df = df.filter(
            F.col("date_heure").isNotNull() & F.col("consommation").isNotNull()
        )
        return valid_df.groupBy("zone_id", "date_heure").agg(
            F.max_by("consommation", "row_id").alias(output_col)
        )

    # The history spans years but the overlap is only days, so prune rows before the earliest real-time timestamp.
    overlap_df = history_df.filter(
        F.col("date_heure") >= min_timestamp_literal(realtime_df, "date_heure")
    )
    avg_history = F.avg("history_mw")
    avg_realtime = F.avg("realtime_mw")
    return (
        get_latest_consumption(overlap_df, "history_mw")
        .join(
            get_latest_consumption(realtime_df, "realtime_mw"),
            ["zone_id", "date_heure"],
        )
        .groupBy("zone_id", local_month("date_heure").alias("month"))
        .agg(
            F.count("*").alias("n_pairs"),
            avg_history.alias("history_mw"),
            avg_realtime.alias("realtime_mw"),
            F.try_divide(100 * (avg_history - avg_realtime), avg_realtime).alias(
                "gap_pct"
            ),
            F.max(F.abs(metrics.error("history_mw", "realtime_mw"))).alias(
                "max_abs_gap_mw"
            ),
        )
    )


def compute_benchmark_error_by_version(grid_df: DataFrame) -> DataFrame:
    """Compute benchmark error per zone and demand version. The benchmark is unbiased only for its target version."""
    metric_cols = ("benchmark_mw", "consumption_mw")
    return (
        grid_df.dropna(subset=list(metric_cols))
        .filter(~F.col("is_interpolated"))
        .groupBy("zone_id", "nature_rank")
        .agg(
            F.count("*").alias("hours"),
            metrics.bias_pct(*metric_cols).alias("bias_pct"),
            metrics.mape(*metric_cols).alias("mape"),
            metrics.mae(*metric_cols).alias("mae_mw"),
        )
    )


def compute_weather_forecast_error(
    archive_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Compute weather forecast error against observations, per city and lead time in days."""
    overlap_df = archive_df.filter(
        F.col("time_utc") >= min_timestamp_literal(forecasts_df, "time_utc")
    )
    observed_df = overlap_df.distinct().withColumnRenamed("temperature", "observed")
    return (
        forecasts_df.distinct()
        .join(observed_df, ["city", "time_utc"])
        .groupBy("city", F.datediff(utc_date("time_utc"), "issued").alias("lead_days"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(metrics.error("temperature", "observed")).alias("bias_c"),
            metrics.mae("temperature", "observed").alias("mae_c"),
            metrics.rmse("temperature", "observed").alias("rmse_c"),
        )
    )


def compute_production_mix(grid_df: DataFrame) -> DataFrame:
    """Compute energy by source, renewable share and carbon intensity per zone and local month.

    Hours with a null value for any source are excluded.
    """
    production = sum(map(F.col, PRODUCTION_COLUMNS))
    renewable = sum(map(F.col, RENEWABLE_COLUMNS))
    production_with_co2 = F.sum(F.when(F.col("co2_g_per_kwh").isNotNull(), production))
    return (
        grid_df.dropna(subset=list(PRODUCTION_COLUMNS))
        .groupBy("zone_id", local_month("hour_utc").alias("month"))
        .agg(
            F.count("*").alias("hours"),
            *[F.sum(source).alias(f"{source}h") for source in PRODUCTION_COLUMNS],
            F.try_divide(F.sum(renewable), F.sum(production)).alias("renewable_share"),
            F.try_divide(
                F.sum(F.col("co2_g_per_kwh") * production), production_with_co2
            ).alias("co2_g_per_kwh"),
        )
    )


def compute_coverage(grid_df: DataFrame) -> DataFrame:
    """Summarize data completeness, granularity and revision status per zone and UTC month."""
    is_measured = F.col("n_points") > 0
    conditions = {
        "measured_hours": is_measured,
        "interpolated_hours": F.col("is_interpolated"),
        "empty_hours": F.col("consumption_mw").isNull(),
        "definitive_hours": is_measured & (F.col("nature_rank") == DEFINITIVE),
        "consolidated_hours": is_measured & (F.col("nature_rank") == CONSOLIDATED),
        "realtime_hours": is_measured & (F.col("nature_rank") == REAL_TIME),
        "no_temperature_hours": F.col("temperature_c").isNull(),
    }
    counts_df = grid_df.groupBy(
        "zone_id", utc_month("hour_utc").alias("month"), "n_points"
    ).agg(
        F.count("*").alias("hours"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    mode = F.max(F.when(is_measured, F.struct("hours", "n_points"))).over(
        Window.partitionBy("zone_id", "month")
    )
    is_undersampled = F.col("n_points") < F.col("usual_points")

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    return (
        counts_df.withColumn("usual_points", mode["n_points"])
        .groupBy("zone_id", "month")
        .agg(
            *sum_columns(
                "hours", "measured_hours", "interpolated_hours", "empty_hours"
            ),
            F.max("usual_points").alias("usual_points"),
            F.sum(F.when(is_undersampled, F.col("measured_hours")).otherwise(0)).alias(
                "thin_hours"
            ),
            *sum_columns(
                "definitive_hours",
                "consolidated_hours",
                "realtime_hours",
                "no_temperature_hours",
            ),
        )
    )
