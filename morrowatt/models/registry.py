"""Model registry that tracks every candidate evaluated by the promotion gate and the model served for each zone.

The run history is the source of truth. Entries and current-model pointers are derived from it, because a rejected rerun
of a version replaces that version's entry but must not remove the zone's served model. All functions expect runs
processed by :func:`~morrowatt.models.gate.with_gate`.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morrowatt.models.spec import ModelSpec
from morrowatt.operators.ranking import first_per_key, top_n_per_key
from morrowatt.runtime import run_concurrently
from morrowatt.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    MODEL_RUNS_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from morrowatt.sources.table import Table

GATE_CRITERIA_FIELDS = {
    "holdout_from": TIMESTAMP,
    "holdout_days": INT,
    "max_mape": DOUBLE,
    "min_gain": DOUBLE,
}
GATED_RUNS_SCHEMA = build_schema(
    MODEL_RUNS_SCHEMA,
    model_mape=DOUBLE,
    naive_mape=DOUBLE,
    passed=BOOLEAN,
    reasons=STRING,
    **GATE_CRITERIA_FIELDS,
)
MODEL_USAGE_SCHEMA = build_schema(
    zone_id=LONG,
    artifact=STRING,
    version=STRING,
    was_promoted=BOOLEAN,
    last_used_at=TIMESTAMP,
)
ENTRIES_SCHEMA = build_schema(
    GATED_RUNS_SCHEMA,
    seq=LONG,
    n_runs=LONG,
    is_current=BOOLEAN,
    file_kept=BOOLEAN,
    saved_artifact=STRING,
)

ZONE_VERSION_KEY = ["zone_id", "version"]
MAX_RETAINED_VERSIONS = 3
MAX_RECENT_ENTRIES = 10


def get_current_runs(runs: DataFrame) -> DataFrame:
    """Return the latest passing run for each zone."""
    return first_per_key(runs.filter("passed"), ["zone_id"], [F.desc("run_id")])


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each zone and version."""
    return first_per_key(runs, ZONE_VERSION_KEY, [F.desc("run_id")])


def get_recent_entries(runs: DataFrame) -> DataFrame:
    """Return the latest run for each of a zone's most recently run versions, ranked by ``recency``."""
    return top_n_per_key(
        get_latest_runs(runs),
        ["zone_id"],
        [F.desc("run_id")],
        MAX_RECENT_ENTRIES,
        "recency",
    )


def build_registry_entries(runs: DataFrame) -> DataFrame:
    """Build one entry per zone and version with its latest run, serving flag and artifact retention flag."""
    latest_passing_run = F.max(F.when(F.col("passed"), F.struct("run_id", "artifact")))
    version_history = runs.groupBy(*ZONE_VERSION_KEY).agg(
        F.count("*").alias("n_runs"),
        latest_passing_run.run_id.alias("_passed_at"),
        latest_passing_run.artifact.alias("saved_artifact"),
    )
    zone_window = Window.partitionBy("zone_id")
    ever_passed = F.col("_passed_at").isNotNull()
    is_current = ever_passed & (
        F.col("_passed_at") == F.max("_passed_at").over(zone_window)
    )
    is_within_retention = (
        F.row_number().over(zone_window.orderBy(ever_passed.desc(), F.desc("version")))
        <= MAX_RETAINED_VERSIONS
    )
    derived_columns = {
        "seq": F.row_number().over(zone_window.orderBy("run_id")).cast("long"),
        "is_current": is_current,
        "file_kept": is_current | (ever_passed & is_within_retention),
    }
    return (
        get_latest_runs(runs)
        .join(version_history, ZONE_VERSION_KEY)
        .withColumns(derived_columns)
        .drop("_passed_at")
    )


def get_serving_status(
    zones: DataFrame, current_runs: DataFrame, signature: str, library_version: str
) -> DataFrame:
    """Return each zone's current run, if any, and its compatibility with the given signature and library version."""
    status = (
        F.when(F.col("run_id").isNull(), "missing")
        .when(~F.col("version").endswith(signature), "other_code")
        .when(F.col("library_version") != library_version, "other_library")
        .otherwise("ready")
    )
    zone_runs = zones.select("zone_id").join(current_runs, "zone_id", "left")
    return zone_runs.withColumns(
        {"status": status, "is_stale": status.isin("missing", "other_code")}
    )
