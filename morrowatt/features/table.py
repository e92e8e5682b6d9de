"""Build the feature table on a continuous hourly axis per zone that includes the forecast horizon."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.features.calendar import CALENDAR_FEATURES
from morrowatt.features.demand import (
    DEMAND_FEATURES,
    LOOK_BACK_HOURS,
    with_demand_features,
)
from morrowatt.features.weather import WEATHER_FEATURES, with_weather_features
from morrowatt.functions import any_of
from morrowatt.functions.clock import (
    from_epoch_hour,
    to_epoch_hour,
    target_day_bounds,
    utc_hour,
)
from morrowatt.operators.blocks import (
    explode_hours,
    compute_series_spans,
    compute_num_partitions,
)
from morrowatt.runtime import materialize
from morrowatt.warehouse.marts import (
    AREA_HOUR_KEYS,
    DEMAND_COLUMNS,
    ZONE_HOUR_KEYS,
    Marts,
)

FEATURES = (*CALENDAR_FEATURES, *WEATHER_FEATURES, *DEMAND_FEATURES)
MODEL_INPUTS = (*FEATURES, "level_7d")
FEATURE_TABLE_COLUMNS = (*ZONE_HOUR_KEYS, *DEMAND_COLUMNS, "level_7d", *FEATURES)


def compute_zone_spans(
    grid: DataFrame, temperature: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute, for each zone with measurements, the time range covering both its demand and its area's temperatures.

    ``grid_first`` and ``grid_last`` bound the zone's rows in ``grid``. ``extra_aggs`` are additional aggregations over
    those rows.
    """
    grid_bounds = utc_hour(F.min("hour_utc")).alias("grid_first"), utc_hour(
        F.max("hour_utc")
    ).alias("grid_last")
    span_bounds = {
        "first_hour": F.least("first_hour", "grid_first"),
        "last_hour": F.greatest("last_hour", "grid_last"),
    }
    return (
        grid.groupBy("zone_id", "area_id")
        .agg(*grid_bounds, *extra_aggs)
        .join(compute_series_spans(temperature, ["area_id"]), "area_id", "left")
        .withColumns(span_bounds)
    )


def materialize_zone_spans(marts: Marts) -> DataFrame:
    """Materialize the result of :func:`compute_zone_spans` so it is computed only once."""
    return materialize(compute_zone_spans(marts.grid, marts.temperature), "spans")


def build_demand_axis(grid: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the demand columns of ``grid``, padded at both ends with null demand to fill :func:`compute_zone_spans`."""
    first_hour = to_epoch_hour("first_hour")
    last_hour = to_epoch_hour("last_hour")
    padding_bounds = [
        F.struct(
            from_epoch_hour(start).alias("first_hour"),
            from_epoch_hour(end).alias("last_hour"),
        )
        for start, end in (
            (first_hour, F.least(last_hour, to_epoch_hour("grid_first") - 1)),
            (F.greatest(first_hour, to_epoch_hour("grid_last") + 1), last_hour),
        )
    ]
    padding_spans = spans.select(
        "zone_id", "area_id", F.inline(F.array(*padding_bounds))
    ).filter(first_hour <= last_hour)
    padding_df = explode_hours(padding_spans).select(
        *ZONE_HOUR_KEYS, "area_id", F.lit(False).alias("is_interpolated")
    )
    return grid.select(*ZONE_HOUR_KEYS, "area_id", *DEMAND_COLUMNS).unionByName(
        padding_df, allowMissingColumns=True
    )


def build_lagged_axis(grid: DataFrame, spans: DataFrame) -> DataFrame:
    """Add demand features to :func:`build_demand_axis`, sizing the partition count from the hours in ``spans``."""
    return with_demand_features(
        build_demand_axis(grid, spans), tasks=compute_num_partitions(spans)
    )


def build_aligned_series(marts: Marts) -> DataFrame:
    """Join demand and temperature on each zone's hourly axis. Future hours have a temperature and null demand."""
    demand_df = build_demand_axis(
        marts.grid, compute_zone_spans(marts.grid, marts.temperature)
    )
    return demand_df.join(marts.temperature, AREA_HOUR_KEYS, "left").select(
        *ZONE_HOUR_KEYS, *DEMAND_COLUMNS, "temperature_c"
    )


def build_features(
    marts: Marts, hour_range: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Build the target, the demand level and all features per zone and hour. Missing values are null.

    If ``hour_range`` is given, only rows in that inclusive range are computed, using just the demand history they need.
    """
    spans = materialize_zone_spans(marts)
    if hour_range is None:
        hourly_df = build_lagged_axis(marts.grid, spans)
    else:
        (first_hour, last_hour), demand_df = hour_range, build_demand_axis(
            marts.grid, spans
        )
        look_back_df = demand_df.filter(
            F.col("hour_utc").between(
                first_hour - timedelta(hours=LOOK_BACK_HOURS), last_hour
            )
        )
        hourly_df = with_demand_features(look_back_df).filter(
            F.col("hour_utc").between(first_hour, last_hour)
        )
    return with_weather_features(hourly_df, marts.temperature, spans).select(
        *FEATURE_TABLE_COLUMNS
    )


def build_target_day_features(marts: Marts, issue_date: date) -> DataFrame:
    """Build the feature rows for the local day after ``issue_date``."""
    return build_features(marts, target_day_bounds(issue_date))


def compute_feature_completeness(
    target_features: DataFrame, zones: DataFrame, issue_date: date
) -> DataFrame:
    """Count each zone's incomplete target hours and list the missing inputs. An hour with no row lacks all inputs."""
    first_hour, last_hour = target_day_bounds(issue_date)
    target_hours = F.lit((last_hour - first_hour) // timedelta(hours=1) + 1).cast(
        "long"
    )
    is_complete = ~any_of(map(F.isnull, MODEL_INPUTS))
    non_null_counts = target_features.groupBy("zone_id").agg(
        F.count_if(is_complete).alias("_complete"),
        *[F.count(name).alias(name) for name in MODEL_INPUTS],
    )
    missing_inputs = [F.when(F.col(name) < target_hours, name) for name in MODEL_INPUTS]
    return (
        zones.select("zone_id")
        .join(non_null_counts, "zone_id", "left")
        .fillna(0)
        .select(
            "zone_id",
            target_hours.alias("target_hours"),
            (target_hours - F.col("_complete")).alias("incomplete_hours"),
            F.concat_ws(",", *missing_inputs).alias("missing_columns"),
            (F.col("_complete") == target_hours).alias("is_complete"),
        )
    )
