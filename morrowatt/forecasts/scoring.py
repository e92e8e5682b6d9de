"""Score forecasts against actual demand, alongside the benchmark and the naive forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.features.demand import WEEK_HOURS
from morrowatt.forecasts.log import TARGET_KEY
from morrowatt.functions.clock import local_date
from morrowatt.functions.metrics import error_scores, percentage_error
from morrowatt.operators.blocks import BLOCK_COLUMN, HourBlocks
from morrowatt.sources.reports import collect_sorted_structs
from morrowatt.warehouse.staging import REAL_TIME

METHODS = ("model", "benchmark", "naive")
MAPE_COLUMNS = tuple(f"{method}_mape" for method in METHODS)
DAILY_COLUMNS = ("day", "hours", *MAPE_COLUMNS, "model_version")
# Maps each trailing horizon to the number of scored days it covers (None for all of them).
HORIZONS = {"last_7_days": 7, "last_30_days": 30, "since_launch": None}


def forecast_columns_by_method() -> dict[str, Column]:
    """Map each method to its forecast column, preferring the frozen benchmark as it is often published after ours."""
    benchmark = F.coalesce("benchmark_published_mw", "benchmark_mw")
    return {
        "model": F.col("forecast_mw"),
        "benchmark": benchmark,
        "naive": F.col("naive_mw"),
    }


def score_aggregates() -> list[Column]:
    """Build a struct of aggregate scores per method from ``actual_mw``, the three forecasts and ``nature_rank``.

    The benchmark predicts real-time values, so it is scored only on rows whose actual is still a real-time value. For
    a fair comparison, the other two methods are also scored on that subset.
    """
    is_realtime = (F.col("nature_rank") == REAL_TIME) & F.col(
        "benchmark_mw"
    ).isNotNull()
    realtime_hours = F.count_if(is_realtime)
    realtime_actual = F.when(is_realtime, F.col("actual_mw"))

    def score_on_realtime(forecast_col: str) -> Column:
        return F.when(
            realtime_hours > 0, F.struct(*error_scores(forecast_col, realtime_actual))
        )

    return [
        F.count("*").alias("hours"),
        F.struct(*error_scores("forecast_mw", "actual_mw")).alias("model"),
        F.struct(*error_scores("naive_mw", "actual_mw")).alias("naive_last_week"),
        realtime_hours.alias("realtime_hours"),
        score_on_realtime("benchmark_mw").alias("benchmark"),
        score_on_realtime("forecast_mw").alias("model_on_realtime"),
        score_on_realtime("naive_mw").alias("naive_on_realtime"),
    ]


def data_version() -> Column:
    """Label the version of the demand data that :func:`score_aggregates` was computed on."""
    return (
        F.when(F.col("realtime_hours") > 0, "real time")
        .otherwise("consolidated")
        .alias("data_version")
    )


def join_current_demand(log: DataFrame, grid: DataFrame) -> DataFrame:
    """Join published forecasts to the current non-interpolated demand, as input for :func:`score_aggregates`."""
    actuals = grid.filter(
        F.col("consumption_mw").isNotNull() & ~F.col("is_interpolated")
    ).select(
        "zone_id",
        F.col("hour_utc").alias("target_hour_utc"),
        F.col("consumption_mw").alias("actual_mw"),
        "benchmark_mw",
        "nature_rank",
    )
    return log.select(*TARGET_KEY, "forecast_mw", "naive_mw").join(actuals, TARGET_KEY)


def compute_scores_by_method(scoring_rows: DataFrame) -> DataFrame:
    """Compute :func:`score_aggregates` per zone and unpivot to one row per method with at least one scored hour."""
    columns_by_method = {
        "model": ("hours", "model"),
        "naive": ("hours", "naive_last_week"),
        **{
            name: ("realtime_hours", name)
            for name in ("benchmark", "model_on_realtime", "naive_on_realtime")
        },
    }
    structs = [
        F.struct(
            F.lit(method).alias("method"),
            F.col(hours_col).alias("hours"),
            F.col(scores_col).alias("scores"),
        )
        for method, (hours_col, scores_col) in columns_by_method.items()
    ]
    by_method = (
        scoring_rows.groupBy("zone_id")
        .agg(*score_aggregates())
        .select("zone_id", F.inline(F.array(*structs)))
    )
    return by_method.filter(F.col("hours") > 0).select(
        "zone_id", "method", "hours", "scores.*"
    )


def compute_daily_scores(log: DataFrame) -> DataFrame:
    """Score each zone's local days where every logged hour has an actual, keeping error sums and counts for rollups."""
    errors = {
        method: percentage_error(forecast, "actual_mw")
        for method, forecast in forecast_columns_by_method().items()
    }
    first_row = F.min(F.struct("target_hour_utc", "issue_date", "model_version"))
    return (
        log.groupBy("zone_id", local_date("target_hour_utc").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.count("actual_mw").alias("measured_hours"),
            first_row["model_version"].alias("model_version"),
            *[
                F.sum(error).alias(f"{method}_error_sum")
                for method, error in errors.items()
            ],
            *[
                F.count(error).alias(f"{method}_errors")
                for method, error in errors.items()
            ],
        )
        .filter(F.col("measured_hours") == F.col("hours"))
        .withColumns(
            {
                f"{m}_mape": F.try_divide(f"{m}_error_sum", f"{m}_errors")
                for m in METHODS
            }
        )
    )


def build_score_history(daily_scores: DataFrame) -> DataFrame:
    """Return one row per zone with the arrays ``days`` (in date order) and ``trailing`` (hour-weighted per horizon)."""

    def aggregate_horizon(horizon: str, num_days: int | None) -> Column:
        def sum_over_horizon(value: Column) -> Column:
            return F.sum(
                value
                if num_days is None
                else F.when(F.col("_recency") <= num_days, value)
            )

        mapes = [
            F.try_divide(
                sum_over_horizon(F.col(f"{m}_error_sum")),
                sum_over_horizon(F.col(f"{m}_errors")),
            )
            for m in METHODS
        ]
        return F.struct(
            F.lit(horizon).alias("horizon"),
            sum_over_horizon(F.lit(1)).alias("days"),
            sum_over_horizon(F.col("hours")).alias("hours"),
            *[score.alias(name) for score, name in zip(mapes, MAPE_COLUMNS)],
        )

    trailing = F.array(
        *[
            aggregate_horizon(horizon, num_days)
            for horizon, num_days in HORIZONS.items()
        ]
    )
    return (
        daily_scores.withColumn(
            "_recency",
            F.row_number().over(Window.partitionBy("zone_id").orderBy(F.desc("day"))),
        )
        .groupBy("zone_id")
        .agg(
            collect_sorted_structs(*DAILY_COLUMNS).alias("days"),
            trailing.alias("trailing"),
        )
    )


def compute_naive_daily_scores(
    grid: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Score the "same hour last week" baseline per zone and local day, using ``num_partitions`` partitions if given."""
    blocks = HourBlocks(["zone_id"], before=WEEK_HOURS)
    blocked = (
        blocks.spread(grid)
        if num_partitions is None
        else blocks.spread(grid).repartition(num_partitions, "zone_id", BLOCK_COLUMN)
    )
    lagged = blocked.withColumn(
        "naive_mw", F.lag("consumption_mw", WEEK_HOURS).over(blocks.window)
    )
    return (
        blocks.gather(lagged)
        .filter(
            F.col("consumption_mw").isNotNull()
            & F.col("naive_mw").isNotNull()
            & ~F.col("is_interpolated")
        )
        .groupBy("zone_id", local_date("hour_utc").alias("day"))
        .agg(F.count("*").alias("hours"), *error_scores("naive_mw", "consumption_mw"))
    )
