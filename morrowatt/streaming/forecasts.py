"""Streaming jobs over the forecast log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.forecasts.log import (
    ISSUE_KEY,
    LOG_KEY,
    TARGET_KEY,
    deduplicate_submissions,
)
from morrowatt.functions.clock import utc_hour
from morrowatt.functions.metrics import percentage_error
from morrowatt.ingest.measurements import INSTANT, readings
from morrowatt.operators.pruning import min_timestamp_literal
from morrowatt.runtime import materialize
from morrowatt.sources.drift import conform_to_schema
from morrowatt.sources.lake import ISSUE_MONTH_PARTITIONING, open_forecast_log
from morrowatt.sources.reports import report_findings
from morrowatt.sources.schemas import (
    DATE,
    DOUBLE,
    FORECAST_BATCHES_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from morrowatt.sources.table import Table, by_month
from morrowatt.streaming.feeds import DOWNLOADS_FEED, SUBMISSIONS_FEED
from morrowatt.streaming.job import PartitioningFactory, StreamJob, upsert_by_priority
from morrowatt.streaming.measurements import REALTIME_READING_SCHEMA

SUBMISSION_SCHEMA = build_schema(FORECAST_BATCHES_SCHEMA, arrived_in=STRING)
SCORED_FORECAST_SCHEMA = build_schema(
    zone_id=LONG,
    issue_date=DATE,
    target_hour_utc=TIMESTAMP,
    forecast_mw=DOUBLE,
    actual_mw=DOUBLE,
    frozen_at=TIMESTAMP,
    ape_pct=DOUBLE,
)


class PublishOnceJob(StreamJob):
    """Maintain a log with one whole submission per zone and issue date: the latest repair, or else the first submitted.

    Rows of unselected submissions are also stored, because a submission may only be flagged as a repair by its last row.
    """

    feeds = (SUBMISSIONS_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.submitted = Table(
            spark,
            f"{folder}/submitted",
            SUBMISSION_SCHEMA,
            ISSUE_MONTH_PARTITIONING,
            LOG_KEY,
        )
        self.log = open_forecast_log(spark, f"{folder}/log")

    def prepare(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, FORECAST_BATCHES_SCHEMA)

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        is_new = F.col("arrived_in") == batch_name
        incoming_df = batch_df.withColumn("arrived_in", F.lit(batch_name))
        partitions = upsert_by_priority(
            self.submitted, incoming_df, [*LOG_KEY, "batch_id"], [is_new]
        )
        submissions_df = self.submitted.read(partitions)
        selected_df = deduplicate_submissions(submissions_df)
        # Derive the previously published state from the stored submissions, so a retried batch reports the same issues.
        previous_df = deduplicate_submissions(submissions_df.filter(~is_new))
        comparison_df = selected_df.join(
            previous_df.select(
                *ISSUE_KEY, F.col("batch_id").alias("replaced_batch_id")
            ),
            ISSUE_KEY,
        )
        report_findings(
            comparison_df.filter(F.col("batch_id") != F.col("replaced_batch_id")),
            f"{self.folder}/replaced_issues/batch={batch_name}",
            "published issues replaced",
        )
        # Upsert only the issues that differ from the log, to preserve the frozen values of the others.
        expected_df = submissions_df.join(selected_df, [*ISSUE_KEY, "batch_id"])
        changed_df = expected_df.join(
            self.log.read_or_empty(partitions),
            [*LOG_KEY, "batch_id", "was_repair"],
            "left_anti",
        )
        self.log.upsert(
            materialize(expected_df.join(changed_df, ISSUE_KEY, "left_semi"), "issues"),
            ISSUE_KEY,
            partitions,
        )

    def result(self) -> DataFrame:
        """Return one row per published issue, with the number of submissions received for it."""
        submission_counts_df = (
            self.submitted.read_or_empty()
            .groupBy(*ISSUE_KEY)
            .agg(F.count_distinct("batch_id").alias("n_submissions"))
        )
        return (
            self.log.read_or_empty()
            .groupBy(*ISSUE_KEY, "batch_id", "was_repair")
            .agg(
                F.count("*").alias("hours"),
                F.sum("forecast_mw").alias("energy_mwh"),
                F.min("issued_at").alias("issued_at"),
            )
            .join(submission_counts_df, ISSUE_KEY)
        )


class FreezeActualsJob(StreamJob):
    """Score the log's unscored forecasts against the earliest download covering their hour, regardless of arrival order."""

    feeds = (DOWNLOADS_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: Table,
        partition_by: PartitioningFactory = by_month,
    ):
        super().__init__(spark, folder)
        self.log = log
        self.readings = Table(
            spark,
            f"{folder}/readings",
            REALTIME_READING_SCHEMA,
            partition_by("date_heure"),
            INSTANT,
        )
        self.scores = Table(
            spark,
            f"{folder}/scores",
            SCORED_FORECAST_SCHEMA,
            partition_by("target_hour_utc"),
            TARGET_KEY,
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(readings(rows), REALTIME_READING_SCHEMA)

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        partitions = upsert_by_priority(
            self.readings, batch_df, INSTANT, ["fetched_at", F.desc("row_id")]
        )
        readings_df = self.readings.read(partitions).withColumn(
            "target_hour_utc", utc_hour("date_heure")
        )
        actuals_df = (
            readings_df.groupBy(*TARGET_KEY, "fetched_at")
            .agg(F.avg("consommation").alias("actual_mw"))
            .groupBy(*TARGET_KEY)
            .agg(
                F.min_by("actual_mw", "fetched_at").alias("actual_mw"),
                F.min("fetched_at").alias("frozen_at"),
            )
        )
        recent_df = self.log.read_or_empty().filter(
            F.col("target_hour_utc")
            >= min_timestamp_literal(readings_df, "target_hour_utc")
        )
        unscored_df = (
            self.scores.within(recent_df, partitions)
            .filter(F.isnull("actual_mw"))
            .select(*LOG_KEY, "forecast_mw")
        )
        scores_df = unscored_df.join(actuals_df, TARGET_KEY).withColumn(
            "ape_pct", percentage_error("forecast_mw", "actual_mw")
        )
        self.scores.overwrite_periods(scores_df)

    def result(self) -> DataFrame:
        return self.scores.read_or_empty()
