"""Streaming jobs over grid measurements."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morrowatt.features.demand import (
    AVAILABILITY_LAG_HOURS,
    LOOK_BACK_DAYS,
    LOOK_BACK_HOURS,
    with_demand_level,
)
from morrowatt.functions.clock import (
    from_epoch_hour,
    to_epoch_hour,
    hours_between,
    utc_date,
    utc_hour,
    utc_midnight,
)
from morrowatt.ingest.measurements import (
    INSTANT,
    LATE_AFTER_HOURS,
    readings,
    timestamped,
)
from morrowatt.operators.blocks import HourBlocks, compute_series_spans
from morrowatt.operators.gaps import find_activity_runs
from morrowatt.quality.hourly import STALE_AFTER_HOURS
from morrowatt.sources.drift import cast_to_double, conform_to_schema
from morrowatt.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    EXPORT_FEED_SCHEMA,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from morrowatt.sources.table import Table, by_month
from morrowatt.streaming.feeds import DOWNLOADS_FEED, HISTORY_FEED, REALTIME_FEED
from morrowatt.streaming.job import PartitioningFactory, StreamJob, upsert_by_priority
from morrowatt.warehouse.marts import ZONE_HOUR_KEYS, build_hourly_aggregates
from morrowatt.warehouse.staging import (
    local_time_matches,
    normalize_measurements,
    version_priority_order,
)

REALTIME_READING_SCHEMA = build_schema(
    zone_id=LONG,
    date_heure=TIMESTAMP,
    row_id=LONG,
    consommation=DOUBLE,
    fetched_at=TIMESTAMP,
)
STRING_ENCODED_COLUMNS = (
    "consommation",
    "eolien",
    "ech_comm_allemagne_belgique",
    "hydraulique_fil_eau_eclusee",
)
LATEST_RECORD_SCHEMA = build_schema(
    EXPORT_FEED_SCHEMA, **dict.fromkeys(STRING_ENCODED_COLUMNS, DOUBLE)
)
DEMAND_FIELDS = {"consumption_mw": DOUBLE, "benchmark_mw": DOUBLE}
LINEAGE_FIELDS = {"source": STRING, "fetched_at": TIMESTAMP, "row_id": LONG}
FINAL_MEASUREMENT_SCHEMA = build_schema(
    zone_id=LONG,
    ts_utc=TIMESTAMP,
    **LINEAGE_FIELDS,
    nature_rank=INT,
    local_time_matches=BOOLEAN,
    **DEMAND_FIELDS,
)
HOURLY_DEMAND_SCHEMA = build_schema(
    zone_id=LONG, hour_utc=TIMESTAMP, **DEMAND_FIELDS, n_points=LONG, nature_rank=INT
)
ROLLING_LEVEL_SCHEMA = build_schema(
    zone_id=LONG, hour_utc=TIMESTAMP, n_hours=LONG, level_7d=DOUBLE
)
ACTIVITY_RUN_SCHEMA = build_schema(zone_id=LONG, run_start=TIMESTAMP, run_end=TIMESTAMP)
FEED_GAP_SCHEMA = build_schema(
    zone_id=LONG,
    silent_from=TIMESTAMP,
    resumed_at=TIMESTAMP,
    silent_hours=DOUBLE,
    severity=STRING,
)


class RealtimeUpsert(StreamJob):
    """Keep the row from the latest download for each zone and timestamp, regardless of arrival order."""

    feeds = (DOWNLOADS_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: PartitioningFactory = by_month,
    ):
        super().__init__(spark, folder)
        self.table = Table(
            spark,
            f"{folder}/realtime",
            LATEST_RECORD_SCHEMA,
            partition_by("date_heure"),
            INSTANT,
        )

    def starting_from(self, seed_table: Table) -> RealtimeUpsert:
        """Seed a new job with previously loaded rows. Rows without ``fetched_at`` rank as older than any download."""
        if seed_table.exists() and not self.table.exists():
            self.merge(self.prepare(seed_table.read()), batch_name="start")
        return self

    def prepare(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            cast_to_double(timestamped(rows), STRING_ENCODED_COLUMNS),
            LATEST_RECORD_SCHEMA,
        )

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        priority_order = [
            F.desc_nulls_last("fetched_at"),
            local_time_matches().eqNullSafe(True).desc(),
            F.desc("row_id"),
        ]
        upsert_by_priority(self.table, batch_df, INSTANT, priority_order)

    def result(self) -> DataFrame:
        return self.table.read_or_empty()


class HourlyConsumptionJob(StreamJob):
    """Maintain hourly means over the highest-priority version of each measurement, including late revisions."""

    feeds = (HISTORY_FEED, REALTIME_FEED)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: PartitioningFactory = by_month,
    ):
        super().__init__(spark, folder)
        self.points = Table(
            spark,
            f"{folder}/points",
            FINAL_MEASUREMENT_SCHEMA,
            partition_by("ts_utc"),
            ["zone_id", "ts_utc"],
        )
        self.hours = Table(
            spark,
            f"{folder}/hours",
            HOURLY_DEMAND_SCHEMA,
            partition_by("hour_utc"),
            ZONE_HOUR_KEYS,
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            normalize_measurements(rows, F.col("source"), F.col("fetched_at")),
            FINAL_MEASUREMENT_SCHEMA,
        )

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        partitions = upsert_by_priority(
            self.points,
            batch_df,
            ["zone_id", "ts_utc"],
            version_priority_order("fetched_at"),
        )
        grouped_by_hour = self.points.read(partitions).groupBy(
            "zone_id", utc_hour("ts_utc").alias("hour_utc")
        )
        aggregates = [
            agg_expr.alias(name)
            for name, agg_expr in build_hourly_aggregates(list(DEMAND_FIELDS)).items()
        ]
        self.hours.overwrite_periods(grouped_by_hour.agg(*aggregates))

    def result(self) -> DataFrame:
        return self.hours.read_or_empty()


class RollingLevelJob(StreamJob):
    """Maintain each zone's rolling seven-day demand level, recomputing every hour whose window contains a late row."""

    feeds = (REALTIME_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: PartitioningFactory = by_month,
    ):
        super().__init__(spark, folder)
        self.points = Table(
            spark,
            f"{folder}/points",
            REALTIME_READING_SCHEMA,
            partition_by("date_heure"),
            INSTANT,
        )
        self.levels = Table(
            spark,
            f"{folder}/levels",
            ROLLING_LEVEL_SCHEMA,
            partition_by("hour_utc"),
            ZONE_HOUR_KEYS,
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(readings(rows), REALTIME_READING_SCHEMA)

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        upsert_by_priority(
            self.points, batch_df, INSTANT, [F.desc("fetched_at"), F.desc("row_id")]
        )
        batch_days_df = batch_df.select(utc_date("date_heure").alias("day")).distinct()
        affected_days = F.sequence(
            F.date_add("day", AVAILABILITY_LAG_HOURS // 24),
            F.date_add("day", LOOK_BACK_DAYS),
        )
        affected_days_df = batch_days_df.select(
            F.explode(affected_days).alias("day")
        ).select(utc_midnight("day").alias("hour_utc"))
        affected_partitions = self.levels.periods_of(affected_days_df)
        input_partitions = {
            lookback
            for partition in affected_partitions
            for lookback in _get_lookback_partitions(partition)
        }
        points_df = self.points.read(sorted(input_partitions)).withColumnRenamed(
            "date_heure", "hour_utc"
        )

        blocks = HourBlocks(["zone_id"], before=LOOK_BACK_HOURS)
        last_level_hour = from_epoch_hour(to_epoch_hour("last_hour") + LOOK_BACK_HOURS)
        spans_df = compute_series_spans(points_df, ["zone_id"]).withColumn(
            "last_hour", last_level_hour
        )
        hourly_df = blocks.resample(
            points_df, spans_df, {"consumption_mw": F.avg("consommation")}
        )
        levels_df = blocks.gather(with_demand_level(hourly_df, blocks)).filter(
            F.col("level_7d").isNotNull()
        )
        self.levels.overwrite_periods(
            self.levels.within(levels_df, affected_partitions)
        )

    def result(self) -> DataFrame:
        return self.levels.read_or_empty()


class FeedGapDetectionJob(StreamJob):
    """Track gaps longer than ``LATE_AFTER_HOURS`` in each zone's feed.

    The state holds the activity runs between gaps rather than individual measurements, since a late row can only extend
    a run, merge runs or start a new one. ``clock`` returns the current time, used to measure ongoing gaps.
    """

    feeds = (REALTIME_FEED,)

    def __init__(self, spark: SparkSession, folder: str, clock: Callable[[], datetime]):
        super().__init__(spark, folder)
        self.clock = clock
        self.runs = Table(spark, f"{folder}/runs", ACTIVITY_RUN_SCHEMA)
        self.silences = Table(spark, f"{folder}/silences", FEED_GAP_SCHEMA)

    def prepare(self, rows: DataFrame) -> DataFrame:
        return readings(rows).select(*INSTANT)

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        now = F.lit(self.clock())
        readings_df = batch_df.filter(F.col("date_heure") <= now)
        existing_runs_df = self.runs.read_or_empty()
        self.runs.update(
            find_activity_runs(
                readings_df,
                ["zone_id"],
                "date_heure",
                LATE_AFTER_HOURS,
                existing_runs_df,
            )
        )
        resumed_at = F.lead("run_start").over(
            Window.partitionBy("zone_id").orderBy("run_start")
        )
        gap_hours = hours_between("silent_from", F.coalesce("resumed_at", now))
        severity = F.when(gap_hours > STALE_AFTER_HOURS, "error").otherwise("warning")
        self.silences.overwrite(
            self.runs.read()
            .withColumns({"silent_from": F.col("run_end"), "resumed_at": resumed_at})
            .withColumns({"silent_hours": gap_hours, "severity": severity})
            .filter(gap_hours > LATE_AFTER_HOURS)
        )

    def result(self) -> DataFrame:
        return self.silences.read_or_empty()


def _get_lookback_partitions(partition: str) -> set[str]:
    """Return the given year, month or day partition and the earlier ones covering its first hour's lookback window."""
    first_day = date.fromisoformat(f"{partition}-01-01"[:10])
    return {
        (first_day - timedelta(days=offset)).isoformat()[: len(partition)]
        for offset in range(LOOK_BACK_DAYS + 1)
    }
