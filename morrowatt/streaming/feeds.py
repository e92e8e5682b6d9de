"""Streaming sources that read new files incrementally or replay an existing table in micro-batches."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.sources import schemas
from morrowatt.sources.storage import Storage, list_files
from morrowatt.sources.table import MissingTable

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """A source table and its schema: lake-managed if ``is_stored``, otherwise in the landing directory.

    Streamed rows have the feed name in the ``source`` column. Loads overwrite whole partitions of a lake-managed table,
    so their rows are redelivered; overwritten files that have not been read yet are skipped.
    """

    name: str
    table: str
    schema: StructType
    is_stored: bool

    def follow(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Return a streaming DataFrame that reads the table's files as they arrive."""
        path = f"{data_dir}/{self.table}.parquet"
        if not Storage(spark, path).exists(path):
            raise MissingTable(f"no table to follow at {path}")
        options = dict(
            maxFilesPerTrigger=files_per_batch,
            ignoreMissingFiles=self.is_stored,
            recursiveFileLookup=True,
        )
        # File streams require a directory or a glob. This glob matches only the table, whether a directory or a single file.
        stream_df = (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(f"{data_dir}/{{{self.table}}}.parquet")
        )
        return stream_df.withColumn("source", F.lit(self.name))

    def replay(
        self, spark: SparkSession, data_dir: str, max_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Stream all of the table's files in write order, in at most ``max_batches`` micro-batches."""
        file_count = list_files(spark, [f"{data_dir}/{self.table}.parquet"]).count()
        return self.follow(spark, data_dir, max(1, math.ceil(file_count / max_batches)))


HISTORY_FEED = Feed("history", "grid_history", schemas.HISTORY_FEED_SCHEMA, True)
REALTIME_FEED = Feed(
    "realtime",
    "grid_realtime",
    schemas.build_schema(schemas.REALTIME_FEED_SCHEMA, fetched_at=schemas.TIMESTAMP),
    True,
)
OBSERVATIONS_FEED = Feed(
    "observations", "weather_archive", schemas.WEATHER_ARCHIVE_SCHEMA, True
)
DOWNLOADS_FEED = Feed("downloads", "grid_exports", schemas.EXPORT_FEED_SCHEMA, False)
WEATHER_PAYLOADS_FEED = Feed(
    "answers", "weather_payloads", schemas.WEATHER_PAYLOADS_SCHEMA, False
)
SUBMISSIONS_FEED = Feed(
    "submissions", "forecast_batches", schemas.FORECAST_BATCHES_SCHEMA, False
)
