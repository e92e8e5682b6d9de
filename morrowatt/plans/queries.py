"""Scheduled pipelines run against a working copy of a snapshot, using its downloads as the landing directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from morrowatt.ingest.queries import PREEXISTING_TABLES
from morrowatt.models.spec import ModelSpec
from morrowatt.runtime import run_concurrently
from morrowatt.sources.lake import SNAPSHOT_TIME, Lake
