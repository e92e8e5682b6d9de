"""Table definitions for a data lake directory.

The same table names are used in three kinds of directory: the lake maintained by the jobs, the landing directory that
receives downloads, and a read-only snapshot that stores each table as a plain Parquet file.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.functions.clock import format_month
from morrowatt.runtime import run_concurrently, create_scratch_dir
from morrowatt.sources import schemas
from morrowatt.sources.table import (
    SINGLE_PARTITION,
    Partitioning,
    Table,
    by_month,
    by_year,
)

# Default run timestamp, model signature and library version for snapshot queries.
SNAPSHOT_TIME = datetime(2025, 5, 3, 10, tzinfo=UTC)
SNAPSHOT_SIGNATURE = "c93b5e"
SNAPSHOT_LIBRARY_VERSION = "2.4.1"

# Tables persisted in the lake. The others are transient inputs in its landing directory.
STORED_TABLES = (
    "zones",
    "cities",
    "grid_history",
    "grid_realtime",
    "weather_archive",
    "weather_forecasts",
    "forecast_log",
    "grid_superseded",
    "history_publications",
    "realtime_publications",
    "weather_vintages",
)

ISSUE_MONTH_PARTITIONING = Partitioning(
    "issue_month", lambda: format_month("issue_date")
)
VINTAGE_PARTITIONING = Partitioning("issued", lambda: F.col("issued"))
MEASUREMENT_SORT_COLUMNS = ("zone_id", "date_heure")


def open_forecast_log(spark: SparkSession, path: str) -> Table:
    """Return the forecast log table at ``path``."""
    return Table(
        spark,
        path,
        schemas.FORECAST_LOG_SCHEMA,
        ISSUE_MONTH_PARTITIONING,
        ("zone_id", "target_hour_utc", "issue_date"),
    )


class Lake:
    """A data lake directory that stores each table under ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = root_dir.rstrip("/")
        self.landing_dir = f"{self.folder}/landing"
        self.warehouse_dir = f"{self.folder}/warehouse"
        self.merged_files_dir = f"{self.folder}/merged_files"
        self.models_dir = f"{self.folder}/models"
        self.reports_dir = f"{self.folder}/reports"
        self.dashboard_dir = f"{self.folder}/dashboard"

    @cached_property
    def zones(self) -> Table:
        """Grid zones, with their weather area and valid demand range."""
        return self._table("zones", schemas.ZONES_SCHEMA)

    @cached_property
    def cities(self) -> Table:
        """Cities and weights used to compute each area's temperature."""
        return self._table("cities", schemas.CITIES_SCHEMA)

    @cached_property
    def grid_history(self) -> Table:
        """Raw consolidated and definitive measurements."""
        return self._table(
            "grid_history", None, by_year("date_heure"), MEASUREMENT_SORT_COLUMNS
        )

    @cached_property
    def grid_realtime(self) -> Table:
        """Real-time measurements."""
        return self._table(
            "grid_realtime", None, by_month("date_heure"), MEASUREMENT_SORT_COLUMNS
        )

    @cached_property
    def grid_superseded(self) -> Table:
        """Superseded versions of real-time measurements, with their publication timestamps."""
        return self._table(
            "grid_superseded", None, by_month("date_heure"), MEASUREMENT_SORT_COLUMNS
        )

    @cached_property
    def history_publications(self) -> Table:
        """Publication timestamp of each row in :attr:`grid_history`."""
        return self._table("history_publications", schemas.PUBLICATIONS_SCHEMA)

    @cached_property
    def realtime_publications(self) -> Table:
        """Publication timestamp of each row in :attr:`grid_realtime`."""
        return self._table("realtime_publications", schemas.PUBLICATIONS_SCHEMA)

    @cached_property
    def grid_exports(self) -> Table:
        """Landed real-time downloads that have not been merged yet."""
        return self._table("grid_exports")

    @cached_property
    def weather_archive(self) -> Table:
        """Observed hourly temperatures."""
        return self._table(
            "weather_archive",
            schemas.WEATHER_ARCHIVE_SCHEMA,
            by_year("time_utc"),
            ("time_utc", "city"),
        )

    @cached_property
    def weather_forecasts(self) -> Table:
        """Hourly temperature forecasts, one vintage per issue date."""
        return self._table(
            "weather_forecasts",
            schemas.WEATHER_FORECASTS_SCHEMA,
            VINTAGE_PARTITIONING,
            ("time_utc", "city"),
        )

    @cached_property
    def weather_vintages(self) -> Table:
        """Weather forecast vintages older than those in :attr:`weather_forecasts`."""
        return self._table(
            "weather_vintages",
            schemas.WEATHER_FORECASTS_SCHEMA,
            by_year("time_utc"),
            ("time_utc", "city"),
        )

    @cached_property
    def weather_payloads(self) -> Table:
        """Landed JSON responses from the weather API that have not been merged yet."""
        return self._table("weather_payloads", schemas.WEATHER_PAYLOADS_SCHEMA)

    @cached_property
    def forecast_log(self) -> Table:
        """Published forecasts and their frozen actuals."""
        return open_forecast_log(self.spark, f"{self.folder}/forecast_log.parquet")

    @cached_property
    def forecast_batches(self) -> Table:
        """Forecast batches submitted for publication."""
        return self._table("forecast_batches", schemas.FORECAST_BATCHES_SCHEMA)

    @cached_property
    def model_runs(self) -> Table:
        """Candidate models with their holdout scores, to be recorded in a registry."""
        return self._table("model_runs", schemas.MODEL_RUNS_SCHEMA)

    def import_tables(self, snapshot: Lake, table_names: Sequence[str]) -> None:
        """Overwrite the given tables with data from a snapshot, partitioned for incremental updates.

        Tables missing from the snapshot are skipped. Measurements with a null timestamp cannot be partitioned and are
        dropped. Rows of ``weather_archive`` and ``weather_forecasts`` are deduplicated.
        """
        existing_tables = [
            name for name in table_names if getattr(snapshot, name).exists()
        ]
        run_concurrently(
            self.spark,
            [partial(self._import_table, snapshot, name) for name in existing_tables],
        )

    def working_copy(self, *table_names: str) -> Lake:
        """Copy the given tables to a new lake in scratch space, so that jobs can run without modifying this one."""
        scratch_lake = Lake(self.spark, create_scratch_dir(self.spark, "lake"))
        scratch_lake.import_tables(self, table_names)
        return scratch_lake

    def _import_table(self, snapshot: Lake, name: str) -> None:
        df = getattr(snapshot, name).read()
        if name in ("grid_history", "grid_realtime", "grid_superseded"):
            df = df.filter(F.col("date_heure").isNotNull())
        elif name in ("weather_archive", "weather_forecasts"):
            df = df.distinct()
        getattr(self, name).overwrite(df)

    def _table(
        self,
        name: str,
        schema: StructType | None = None,
        partitioning: Partitioning = SINGLE_PARTITION,
        sort_cols: Sequence[str] = (),
    ) -> Table:
        return Table(
            self.spark, f"{self.folder}/{name}.parquet", schema, partitioning, sort_cols
        )
