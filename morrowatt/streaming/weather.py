"""Streaming jobs over weather data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.features.weather import heating_degrees, with_smoothed_temperature
from morrowatt.operators.blocks import HourBlocks
from morrowatt.runtime import materialize
from morrowatt.sources.payloads import accept_payloads
from morrowatt.sources.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from morrowatt.sources.summaries import summarized
from morrowatt.sources.table import Table, by_month
from morrowatt.streaming.feeds import WEATHER_PAYLOADS_FEED, OBSERVATIONS_FEED
from morrowatt.streaming.job import PartitioningFactory, StreamJob, upsert_by_priority
from morrowatt.warehouse.marts import AREA_HOUR_KEYS, build_area_temperature
from morrowatt.warehouse.store import TEMPERATURE_HOURLY

CITY_READING_SCHEMA = build_schema(
    city=STRING,
    hour_utc=TIMESTAMP,
    temperature=DOUBLE,
    kind=STRING,
    fetched_at=TIMESTAMP,
    payload_id=LONG,
    pos=INT,
)
OBSERVATION_SCHEMA = build_schema(city=STRING, time_utc=TIMESTAMP, temperature=DOUBLE)
SMOOTHED_TEMPERATURE_SCHEMA = build_schema(
    OBSERVATION_SCHEMA, n_readings=LONG, temp_smooth=DOUBLE, heating_degrees=DOUBLE
)
SMOOTHING_STATE_SCHEMA = build_schema(
    city=STRING, time_utc=TIMESTAMP, n_readings=LONG, temp_smooth=DOUBLE
)
CITY_TIME_KEYS = ["city", "time_utc"]


class AreaTemperatureJob(StreamJob):
    """Maintain each area's hourly temperature from JSON payloads, preferring observations, then the latest payload."""

    feeds = (WEATHER_PAYLOADS_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: DataFrame,
        partition_by: PartitioningFactory = by_month,
    ):
        super().__init__(spark, folder)
        self.cities = cities
        partitioning = partition_by("hour_utc")
        self.readings = Table(
            spark,
            f"{folder}/readings",
            CITY_READING_SCHEMA,
            partitioning,
            ["city", "hour_utc"],
        )
        self.temperature = Table(
            spark,
            f"{folder}/temperature",
            TEMPERATURE_HOURLY,
            partitioning,
            AREA_HOUR_KEYS,
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("kind").isin("archive", "forecast"))

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        valid_df = accept_payloads(
            batch_df, self.cities, f"{self.folder}/rejected/batch={batch_name}"
        )
        priority_order = [
            F.col("kind") != "archive",
            F.desc("fetched_at"),
            F.desc("payload_id"),
            F.desc("pos"),
        ]
        hourly_df = valid_df.withColumnRenamed("time_utc", "hour_utc")
        partitions = upsert_by_priority(
            self.readings, hourly_df, ["city", "hour_utc"], priority_order
        )
        self.temperature.overwrite_periods(
            build_area_temperature(self.readings.read(partitions), self.cities)
        )

    def result(self) -> DataFrame:
        return self.temperature.read_or_empty()


class TemperatureSmoothingJob(StreamJob):
    """Incrementally update each city's smoothed temperature.

    Every stored row holds the running average and reading count. Each city's last row per partition is stored
    separately as the state to resume from. A batch resumes just before a city's earliest new or revised reading; if that
    reading arrived late, all subsequent rows are recomputed.
    """

    feeds = (OBSERVATIONS_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: PartitioningFactory = by_month,
    ):
        super().__init__(spark, folder)
        self.smoothed = Table(
            spark,
            f"{folder}/smoothed",
            SMOOTHED_TEMPERATURE_SCHEMA,
            partition_by("time_utc"),
            ["city", "time_utc"],
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.select(*OBSERVATION_SCHEMA.names)

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        existing_df = self.smoothed.read_or_empty(self.smoothed.periods_of(batch_df))
        updates = batch_df.join(
            existing_df, OBSERVATION_SCHEMA.names, "left_anti"
        ).groupBy(*CITY_TIME_KEYS)
        updates = materialize(
            updates.agg(F.max("temperature").alias("temperature")), "observations"
        )
        updated_partitions = self.smoothed.periods_of(updates)
        if not updated_partitions:
            return
        partitions = sorted(
            {
                *updated_partitions,
                *[
                    partition
                    for partition in self.smoothed.periods()
                    if partition > updated_partitions[0]
                ],
            }
        )
        start_times_df = materialize(
            updates.groupBy("city").agg(F.min("time_utc").alias("_start")), "starts"
        )
        stored_df = self.smoothed.read_or_empty(partitions).join(
            start_times_df, "city", "left"
        )
        is_outdated = (F.col("time_utc") >= F.col("_start")).eqNullSafe(True)
        unaffected_df = stored_df.filter(~is_outdated).drop("_start")
        candidate_states_df = summarized(
            self.smoothed,
            "last_rows",
            SMOOTHING_STATE_SCHEMA,
            _get_latest_state_per_city,
        ).union(unaffected_df.select(*SMOOTHING_STATE_SCHEMA.names))
        initial_states_df = _get_latest_state_per_city(
            candidate_states_df.join(start_times_df, "city").filter(~is_outdated)
        )

        blocks = HourBlocks(["city"], time="time_utc")
        unrevised_df = (
            stored_df.filter(is_outdated)
            .select(*OBSERVATION_SCHEMA.names)
            .join(updates, CITY_TIME_KEYS, "left_anti")
        )
        smoothed_df = with_smoothed_temperature(
            blocks.spread(unrevised_df.unionByName(updates)),
            blocks,
            "temperature",
            initial_states_df,
        )
        recomputed_df = blocks.gather(smoothed_df).withColumn(
            "heating_degrees", heating_degrees()
        )
        self.smoothed.overwrite_periods(unaffected_df.unionByName(recomputed_df))

    def result(self) -> DataFrame:
        return self.smoothed.read_or_empty()


def _get_latest_state_per_city(rows: DataFrame, *within: Column) -> DataFrame:
    return rows.groupBy("city", *within).agg(
        *[
            F.max_by(name, "time_utc").alias(name)
            for name in SMOOTHING_STATE_SCHEMA.names[1:]
        ]
    )
