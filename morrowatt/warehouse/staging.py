"""Cast raw sources to their staging types and deduplicate records delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import format_local_time
from morrowatt.operators.dealing import repartition_for_ranking
from morrowatt.operators.ranking import first_per_key
from morrowatt.runtime import run_concurrently, materialize, task_count
from morrowatt.sources.drift import cast_to_double
from morrowatt.sources.lake import Lake

DEFINITIVE, CONSOLIDATED, REAL_TIME = 1, 2, 3
# Known source status labels mapped to their rank (lower is more final).
STATUS_RANKS = {
    "Données définitives": DEFINITIVE,
    "Données consolidées": CONSOLIDATED,
    "Données temps réel": REAL_TIME,
}

# Each staged measure mapped to the raw columns that are summed to produce it.
MEASURE_SOURCE_COLUMNS = {
    "consumption_mw": ("consommation",),
    "benchmark_mw": ("prevision_j1",),
    "nuclear_mw": ("nucleaire",),
    "wind_mw": ("eolien",),
    "solar_mw": ("solaire",),
    "hydro_mw": ("hydraulique",),
    "gas_mw": ("gaz",),
    "coal_oil_mw": ("charbon", "fioul"),
    "bioenergy_mw": ("bioenergies",),
    "net_imports_mw": ("ech_physiques",),
    "co2_g_per_kwh": ("taux_co2",),
}
MEASURE_COLUMNS = tuple(MEASURE_SOURCE_COLUMNS)
RAW_MEASURE_COLUMNS = tuple(
    raw_col
    for source_cols in MEASURE_SOURCE_COLUMNS.values()
    for raw_col in source_cols
)
MIN_READINGS_PER_TASK = 20_000
MAX_READINGS_PER_TASK = 500_000


def nature_rank() -> Column:
    """Map a raw row's free-text status to its rank, ignoring case. Unknown statuses default to real time."""
    nature = F.col("nature")
    # Nearly all rows have a standard label, and an equality check is much cheaper than a regex match.
    exact_matches = [
        F.when(nature == label, rank) for label, rank in STATUS_RANKS.items()
    ]
    regex_match = F.when(nature.rlike("(?iu)définitives"), DEFINITIVE).when(
        nature.rlike("(?iu)consolidées"), CONSOLIDATED
    )
    return F.coalesce(*exact_matches, regex_match, F.lit(REAL_TIME))


def reported_local_time() -> Column:
    """Return the local date and time string reported by the source; null if either part is missing."""
    return F.concat("date", F.lit(" "), "heure")


def derived_local_time() -> Column:
    """Convert a raw row's timestamp to local time, in the same format as :func:`reported_local_time`."""
    return format_local_time("date_heure", separator=" ")


def local_time_matches() -> Column:
    """Check whether a raw row's reported local time matches its timestamp; null if none is reported."""
    return reported_local_time() == derived_local_time()


def normalize_measurements(
    raw_df: DataFrame, source: str | Column, *extra_cols: Column
) -> DataFrame:
    """Drop rows without a timestamp and select the status rank, local time check, measures as doubles and ``extra_cols``."""
    return cast_to_double(
        raw_df.filter(F.col("date_heure").isNotNull()), RAW_MEASURE_COLUMNS
    ).select(
        "zone_id",
        F.col("date_heure").alias("ts_utc"),
        F.lit(source).alias("source"),
        "row_id",
        nature_rank().alias("nature_rank"),
        local_time_matches().alias("local_time_matches"),
        *[
            sum(map(F.col, rest), F.col(first)).alias(name)
            for name, (first, *rest) in MEASURE_SOURCE_COLUMNS.items()
        ],
        *extra_cols,
    )


def union_measurements(history: DataFrame, realtime: DataFrame) -> DataFrame:
    """Normalize and union both raw sources, keeping every version of each measurement."""
    return normalize_measurements(history, "history").unionByName(
        normalize_measurements(realtime, "realtime")
    )


def load_measurement_versions(lake: Lake) -> DataFrame:
    """Load every version of each measurement from the lake."""
    return union_measurements(lake.grid_history.read(), lake.grid_realtime.read())


def load_measurement_keys(lake: Lake) -> DataFrame:
    """Load the ``zone_id`` and ``date_heure`` of every timestamped raw row in the lake."""
    history_df, realtime_df = (
        table.read().select("zone_id", "date_heure")
        for table in (lake.grid_history, lake.grid_realtime)
    )
    return history_df.union(realtime_df).filter(F.col("date_heure").isNotNull())


def version_priority_order(recency_col: str | None = None) -> list[Column]:
    """Return the sort order for deduplicating measurement versions, most final status first.

    When DST starts, the source also sends rows for nonexistent local times, with the timestamps of the following hour.
    Their reported local time does not match, so they sort after valid rows of the same rank. Remaining ties are broken
    by the greatest ``recency_col`` value, if given, then by preferring the history source, then by the latest arrival.
    """
    recency_order = [F.desc(recency_col)] if recency_col else []
    return [
        F.asc("nature_rank"),
        F.desc_nulls_last("local_time_matches"),
        *recency_order,
        F.asc("source"),
        F.desc("row_id"),
    ]


def deduplicate_measurements(versions_df: DataFrame) -> DataFrame:
    """Keep one whole row per zone and timestamp, chosen by :func:`version_priority_order`."""
    dedup_keys = ["zone_id", "ts_utc"]
    return first_per_key(
        repartition_for_ranking(versions_df, *dedup_keys),
        dedup_keys,
        version_priority_order(),
    )


def merge_temperature_sources(
    archive_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Return one temperature per city and hour: the observation if available, otherwise the latest forecast."""
    # Give observations the maximum issue date so that max_by selects them, which is cheaper than ranking rows.
    sentinel_date = F.lit(date.max)
    is_observed = F.col("issued") == sentinel_date
    readings_df = archive_df.withColumn("issued", sentinel_date).unionByName(
        forecasts_df
    )
    # Readings compress too well to size partitions by bytes. Partitioning by hour also co-locates them for the area means.
    num_partitions = task_count(
        archive_df.sparkSession,
        readings_df.count(),
        MIN_READINGS_PER_TASK,
        MAX_READINGS_PER_TASK,
    )
    return (
        readings_df.repartition(max(2, num_partitions), "time_utc")
        .groupBy("city", F.col("time_utc").alias("hour_utc"))
        .agg(
            F.max_by("temperature", "issued").alias("temperature"),
            F.max("issued").alias("issued"),
        )
        .select(
            "city",
            "hour_utc",
            "temperature",
            F.when(is_observed, "observed").otherwise("forecast").alias("kind"),
            F.when(~is_observed, F.col("issued")).alias("issued"),
        )
    )


def load_city_temperatures(lake: Lake) -> DataFrame:
    """Load one temperature per city and hour from the lake, preferring observations over forecasts."""
    return merge_temperature_sources(
        lake.weather_archive.read(), lake.weather_forecasts.read()
    )


@dataclass(frozen=True)
class Staged:
    """Inputs to the hourly marts: one measurement per zone and timestamp, one temperature per city and hour, and the city list."""

    measurements: DataFrame
    temperatures: DataFrame
    cities: DataFrame

    @classmethod
    def unstored(cls, lake: Lake) -> Staged:
        """Return the staging tables as lazy DataFrames over the raw lake, for callers that read each table once."""
        return cls(
            deduplicate_measurements(load_measurement_versions(lake)),
            load_city_temperatures(lake),
            lake.cities.read(),
        )

    @classmethod
    def derive(cls, lake: Lake, measures: Sequence[str] = MEASURE_COLUMNS) -> Staged:
        """Materialize the staging tables in scratch space, so a run that both builds and tests scans each raw table once."""
        lazy_tables = cls.unstored(lake)
        points_df = lazy_tables.measurements.select(
            "zone_id", "ts_utc", "nature_rank", *measures
        )
        steps = [
            lambda: materialize(points_df, "staged-grid"),
            lambda: materialize(lazy_tables.temperatures, "staged-weather"),
        ]
        return cls(*run_concurrently(lake.spark, steps), lazy_tables.cities)
