"""Hourly data marts: demand and production per zone, and temperature per area."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import from_epoch_hour, to_epoch_hour, local_date
from morrowatt.operators.blocks import HourBlocks, compute_series_spans
from morrowatt.runtime import run_concurrently, materialize
from morrowatt.sources.city_list import with_area_shares
from morrowatt.sources.lake import Lake
from morrowatt.warehouse.staging import (
    MEASURE_COLUMNS,
    Staged,
    load_city_temperatures,
    load_measurement_versions,
    deduplicate_measurements,
)

ZONE_HOUR_KEYS = ["zone_id", "hour_utc"]
AREA_HOUR_KEYS = ["area_id", "hour_utc"]
DEMAND_COLUMNS = ("consumption_mw", "benchmark_mw", "nature_rank", "is_interpolated")


def build_hourly_aggregates(
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> dict[str, Column]:
    """Return the hourly aggregate expressions for staged rows. ``n_points`` keeps 15- and 30-minute periods comparable."""
    means = {measure: F.avg(measure) for measure in measures}
    return {
        **means,
        "n_points": F.count("consumption_mw"),
        "nature_rank": F.min("nature_rank"),
    }


def build_hourly_grid(
    staged_df: DataFrame,
    spans_df: DataFrame,
    keys: Sequence[str] = ("zone_id",),
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Resample deduplicated measurements to one row for every hour of each series' span.

    A single missing hour of consumption or benchmark is interpolated as the mean of its neighbours: the source skips
    one hour when DST ends, and lag features need a continuous series. Longer gaps stay null.
    """
    blocks = HourBlocks(keys, before=1, after=1)
    points_df = staged_df.withColumnRenamed("ts_utc", "hour_utc")
    interpolated_cols = [
        name for name in ("consumption_mw", "benchmark_mw") if name in measures
    ]
    hourly_df = blocks.resample(
        points_df, spans_df, build_hourly_aggregates(measures), interpolated_cols
    )
    n_points = F.coalesce("n_points", F.lit(0))
    is_interpolated = (n_points == 0) & F.col("consumption_mw").isNotNull()
    return blocks.gather(hourly_df).withColumns(
        {"n_points": n_points, "is_interpolated": is_interpolated}
    )


def load_hourly_grid(
    lake: Lake, zones_df: DataFrame | None = None, since: Column | None = None
) -> DataFrame:
    """Build each zone's hourly series from its first to its last raw row, adding ``area_id`` if ``zones_df`` is given.

    Pass ``since`` to skip staging older rows. Earlier hours are then missing or empty, but every zone keeps its last
    hour so that it still appears in the output.
    """
    versions_df = load_measurement_versions(lake)
    spans_df = compute_series_spans(versions_df, ["zone_id"], "ts_utc")
    if since is not None:
        padded_start = from_epoch_hour(to_epoch_hour(since) - 1)
        versions_df = versions_df.filter(F.col("ts_utc") >= padded_start)
        spans_df = spans_df.withColumn(
            "first_hour", F.least("last_hour", F.greatest("first_hour", padded_start))
        )
    return build_hourly_grid(
        deduplicate_measurements(versions_df),
        spans_df if zones_df is None else with_area_id(spans_df, zones_df),
    )


def with_area_id(df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add each zone's ``area_id``; null for a zone that is not configured."""
    return df.join(zones_df.select("zone_id", "area_id"), "zone_id", "left")


def with_temperature(grid_df: DataFrame, temperature_df: DataFrame) -> DataFrame:
    """Left-join the area temperature and its forecast flag onto hourly rows."""
    return grid_df.join(
        temperature_df.withColumnRenamed("is_forecast", "temperature_is_forecast"),
        AREA_HOUR_KEYS,
        "left",
    )


def compute_weighted_area_temperature(
    readings_df: DataFrame,
    cities_df: DataFrame,
    *extra_aggs: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the weighted mean ``temperature_c`` per area and hour, plus any ``extra_aggs``.

    ``readings_df`` must be unique by city, hour and any additional ``keys``. Only hours in which every city of the area
    has a reading are kept, so that the weighting is consistent across hours.
    """
    weighted_mean = F.try_divide(
        F.sum(F.col("temperature") * F.col("weight")), F.sum("weight")
    )
    return (
        readings_df.join(
            with_area_shares(cities_df).select(
                "city", "area_id", "weight", "area_cities"
            ),
            "city",
        )
        .groupBy(*AREA_HOUR_KEYS, *keys)
        .agg(
            weighted_mean.alias("temperature_c"),
            *extra_aggs,
            (F.count("*") == F.max("area_cities")).alias("_complete"),
        )
        .filter("_complete")
        .drop("_complete")
    )


def build_area_temperature(readings_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Build the hourly temperature table; ``is_forecast`` flags hours that include any forecast reading."""
    return compute_weighted_area_temperature(
        readings_df,
        cities_df,
        F.bool_or(F.col("kind") == "forecast").alias("is_forecast"),
    )


def load_area_temperature(lake: Lake) -> DataFrame:
    """Build the hourly temperature table directly from the lake's raw weather data."""
    return build_area_temperature(load_city_temperatures(lake), lake.cities.read())


def build_day_ahead_temperature(
    forecasts_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Compute each area's hourly temperature from the latest forecasts issued before the hour's local date."""
    readings_df = (
        forecasts_df.filter(F.col("issued") < local_date("time_utc"))
        .groupBy("city", F.col("time_utc").alias("hour_utc"))
        .agg(
            F.max_by("temperature", "issued").alias("temperature"),
            F.max("issued").alias("issued"),
        )
    )
    issue_date_aggs = F.min("issued").alias("oldest_issued"), F.max("issued").alias(
        "newest_issued"
    )
    return compute_weighted_area_temperature(readings_df, cities_df, *issue_date_aggs)


@dataclass(frozen=True)
class Marts:
    """Both hourly tables and the configured zones, used as inputs to features, data quality tests and reports.

    Within a zone, ``grid`` has a row for every hour from its first to its last, and includes the zone's ``area_id``.
    """

    grid: DataFrame
    temperature: DataFrame
    zones: DataFrame

    @classmethod
    def unstored(cls, lake: Lake) -> Marts:
        """Return the marts as lazy DataFrames over the raw lake, for callers that read each table once."""
        zones_df = lake.zones.read()
        return cls(
            load_hourly_grid(lake, zones_df), load_area_temperature(lake), zones_df
        )

    @classmethod
    def derive(
        cls,
        lake: Lake,
        grid_columns: Sequence[str] = DEMAND_COLUMNS,
        since: Column | None = None,
    ) -> Marts:
        """Materialize the marts in scratch space without a warehouse, limiting the grid to ``grid_columns`` from ``since`` on."""
        zones_df = lake.zones.read()
        grid_df = load_hourly_grid(lake, zones_df, since).select(
            *ZONE_HOUR_KEYS, "area_id", *grid_columns
        )
        return cls(grid_df, load_area_temperature(lake), zones_df).in_scratch()

    @classmethod
    def of_staged(cls, staged: Staged, zones_df: DataFrame) -> Marts:
        """Return the marts as lazy DataFrames over materialized staging tables, using the measures they contain."""
        points_df = staged.measurements
        spans_df = with_area_id(
            compute_series_spans(points_df, ["zone_id"], "ts_utc"), zones_df
        )
        grid_df = build_hourly_grid(
            points_df,
            spans_df,
            measures=[name for name in MEASURE_COLUMNS if name in points_df.columns],
        )
        return cls(
            grid_df,
            build_area_temperature(staged.temperatures, staged.cities),
            zones_df,
        )

    def in_scratch(self) -> Marts:
        """Materialize both hourly tables in scratch space to avoid recomputation."""
        steps = [
            lambda: materialize(self.grid, "grid"),
            lambda: materialize(self.temperature, "temperature"),
        ]
        return Marts(*run_concurrently(self.zones.sparkSession, steps), self.zones)

    def only(self, zones_df: DataFrame) -> Marts:
        """Return the marts with ``grid`` and ``zones`` filtered to the given zones."""
        zone_ids_df = zones_df.select("zone_id")
        grid_df, zones_df = (
            df.join(zone_ids_df, "zone_id", "left_semi")
            for df in (self.grid, self.zones)
        )
        return Marts(grid_df, self.temperature, zones_df)
