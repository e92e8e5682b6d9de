"""Per-zone regressions of working-day demand on heating degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.features.weather import HEATING_THRESHOLD_C

MIN_HOURS = 168
# Candidate heating thresholds: 8 to 20 degrees in steps of 0.5.
THRESHOLDS_C = [half_degrees / 2 for half_degrees in range(16, 41)]
# Smoothing a constant temperature introduces floating-point noise, which must not be treated as real variation.
TOLERANCE_C = 1e-9


def fit_heating_regressions(usable_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of demand on heating degrees per zone, giving base load and MW per degree."""
    demand = "consumption_mw"
    heating = "heating_degrees"
    slope = F.when(
        F.max(heating) - F.min(heating) > TOLERANCE_C,
        F.covar_pop(demand, heating) / F.var_pop(heating),
    )
    r_squared = slope * F.try_divide(F.covar_pop(demand, heating), F.var_pop(demand))
    return (
        _filter_working_days(usable_df)
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("hours"),
            (F.avg(demand) - slope * F.avg(heating)).alias("base_mw"),
            slope.alias("mw_per_degree"),
            F.try_divide(100 * slope, F.avg(demand)).alias("pct_per_degree"),
            F.when(F.max(demand) > F.min(demand), r_squared).alias("r_squared"),
        )
        .filter(F.col("hours") >= MIN_HOURS)
    )


def find_best_thresholds(usable_df: DataFrame) -> DataFrame:
    """Find the heating threshold that minimizes the regression RMSE for each zone.

    Rows are scanned once and aggregated into moments per temperature band between adjacent thresholds. Each band lies
    entirely above or below every threshold, so all fits can be computed exactly from these aggregates.
    """
    temperature = F.col("temp_smooth")
    demand = F.col("consumption_mw")
    n = F.col("n")
    band = F.width_bucket(
        temperature,
        F.lit(THRESHOLDS_C[0]),
        F.lit(THRESHOLDS_C[-1]),
        len(THRESHOLDS_C) - 1,
    )
    band_stats_df = (
        _filter_working_days(usable_df)
        .groupBy("zone_id", band.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.avg(temperature).alias("mean_t"),
            F.avg(demand).alias("mean_y"),
            F.var_pop(temperature).alias("var_t"),
            F.var_pop(demand).alias("var_y"),
            F.covar_pop(temperature, demand).alias("cov_ty"),
        )
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    def deviation_from_mean(value: Column) -> Column:
        window = Window.partitionBy("zone_id", "threshold_c")
        return value - F.sum(n * value).over(window) / F.sum(n).over(window)

    is_below_threshold = (F.col("mean_t") < F.col("threshold_c")).cast("double")
    d_heating = F.col("d_heating")
    d_demand = F.col("d_demand")
    heating_variance = weighted_mean(
        is_below_threshold * F.col("var_t") + d_heating * d_heating
    )
    covariance = weighted_mean(
        d_heating * d_demand - is_below_threshold * F.col("cov_ty")
    )
    explained_variance = F.when(
        heating_variance > TOLERANCE_C**2, covariance * covariance / heating_variance
    ).otherwise(0.0)
    residual_variance = F.greatest(
        weighted_mean(F.col("var_y") + d_demand * d_demand) - explained_variance,
        F.lit(0.0),
    )
    heating_degrees = is_below_threshold * (F.col("threshold_c") - F.col("mean_t"))
    fits_df = (
        band_stats_df.withColumn("threshold_c", F.explode(F.lit(THRESHOLDS_C)))
        .withColumns(
            {
                "d_heating": deviation_from_mean(heating_degrees),
                "d_demand": deviation_from_mean(F.col("mean_y")),
            }
        )
        .groupBy("zone_id", "threshold_c")
        .agg(F.sum(n).alias("hours"), F.sqrt(residual_variance).alias("rmse"))
    )
    # Break RMSE ties in favor of the threshold closest to the default.
    best_fit = F.min(
        F.struct(
            "rmse", F.abs(F.col("threshold_c") - HEATING_THRESHOLD_C), "threshold_c"
        )
    )
    return (
        fits_df.filter(F.col("hours") >= MIN_HOURS)
        .groupBy("zone_id", "hours")
        .agg(
            F.max(
                F.when(F.col("threshold_c") == HEATING_THRESHOLD_C, F.col("rmse"))
            ).alias("default_rmse_mw"),
            best_fit["threshold_c"].alias("threshold_c"),
            best_fit["rmse"].alias("best_rmse_mw"),
        )
    )


def _filter_working_days(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_weekend_or_holiday") == 0)
