"""The forecast log: published forecasts and the first measured values observed for their target hours.

Published issues are immutable; otherwise a rerun with more data could retroactively improve the track record. The
only exception is a repair, which must be requested explicitly and is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.functions import any_of
from morrowatt.operators.pruning import min_timestamp_literal
from morrowatt.runtime import materialize
from morrowatt.sources import schemas
from morrowatt.sources.drift import conform_to_schema
from morrowatt.sources.reports import report_findings
from morrowatt.sources.table import Table

ISSUE_KEY = ["zone_id", "issue_date"]
LOG_KEY = [*ISSUE_KEY, "target_hour_utc"]
TARGET_KEY = ["zone_id", "target_hour_utc"]

# Maps each frozen (write-once) log column to its source column in the hourly table.
FROZEN_COLUMN_SOURCES = {
    "actual_mw": "consumption_mw",
    "benchmark_published_mw": "benchmark_mw",
}


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Select one batch per issue: the latest repair if there is one, otherwise the first submission."""
    latest_repair_id = F.max(F.when(F.col("is_repair"), F.col("batch_id")))
    return submissions.groupBy(*ISSUE_KEY).agg(
        F.coalesce(latest_repair_id, F.min("batch_id")).alias("batch_id"),
        (F.count_if("is_repair") > 0).alias("was_repair"),
    )


def publish(log: Table, submissions: DataFrame, report_dir: str) -> DataFrame:
    """Write submissions to the log, each one atomically, and return the accepted issues.

    A submission is accepted if its issue is not in the log yet, or if it is a repair newer than any already applied.
    A repair discards the issue's frozen values. Submissions without a ``batch_id`` are treated as the newest. The ID
    of the last repair that had one is stored in ``earlier_repair``, so replaying that repair is a no-op.
    """
    repair_batch_id = F.when(F.col("was_repair"), F.col("batch_id"))
    last_applied_repair = F.max(F.greatest(repair_batch_id, "earlier_repair")).alias(
        "earlier_repair"
    )
    existing_rows = log.read_or_empty(log.periods_of(submissions))
    published = existing_rows.groupBy(*ISSUE_KEY).agg(
        F.count("*").alias("replaced_rows"), last_applied_repair
    )
    is_published = F.col("replaced_rows").isNotNull()
    is_new_repair = F.col("was_repair") & F.coalesce(
        F.col("batch_id") > F.col("earlier_repair"), F.lit(True)
    )
    candidates = deduplicate_submissions(submissions).join(published, ISSUE_KEY, "left")
    accepted = materialize(candidates.filter(~is_published | is_new_repair), "accepted")
    report_findings(
        accepted.filter(is_published),
        report_dir,
        "published issues replaced by a repair",
    )

    new_rows = (
        submissions.select(*schemas.FORECAST_SCHEMA.names, "batch_id")
        .distinct()
        .join(accepted.withColumnRenamed("batch_id", "_accepted"), ISSUE_KEY)
        .filter(F.col("batch_id").eqNullSafe(F.col("_accepted")))
    )
    affected_months = log.periods_of(accepted)
    unchanged_rows = log.read_or_empty(affected_months).join(
        accepted, ISSUE_KEY, "left_anti"
    )
    log.update(
        unchanged_rows.unionByName(conform_to_schema(new_rows, log.schema)),
        affected_months,
    )
    return accepted


def with_actuals(log_rows: DataFrame, grid: DataFrame) -> DataFrame:
    """Backfill nulls in the frozen columns from the hourly table.

    ``newly_frozen`` flags rows whose actual was filled, and ``is_filled`` flags rows where either column was filled.
    """
    measurements = grid.select(
        "zone_id",
        F.col("hour_utc").alias("target_hour_utc"),
        *[
            F.col(source).alias(f"_{name}")
            for name, source in FROZEN_COLUMN_SOURCES.items()
        ],
    )
    can_fill = {
        name: F.col(name).isNull() & F.col(f"_{name}").isNotNull()
        for name in FROZEN_COLUMN_SOURCES
    }
    return (
        conform_to_schema(log_rows, schemas.FORECAST_LOG_SCHEMA)
        .join(measurements, TARGET_KEY, "left")
        .withColumns(
            {
                "newly_frozen": can_fill["actual_mw"],
                "is_filled": any_of(can_fill.values()),
            }
        )
        .withColumns(
            {name: F.coalesce(name, f"_{name}") for name in FROZEN_COLUMN_SOURCES}
        )
        .drop(*[f"_{name}" for name in FROZEN_COLUMN_SOURCES])
    )


def persist_actuals(log: Table, grid: DataFrame) -> DataFrame:
    """Upsert newly measured values into the log and return the updated rows.

    Consolidated values arrive months later and are a few percent higher. Keeping the first observed value prevents
    them from changing historical scores. Only months with values to fill are rewritten.
    """
    pending_rows = log.read_or_empty().filter(
        any_of(map(F.isnull, FROZEN_COLUMN_SOURCES))
    )
    recent_grid = grid.filter(
        F.col("hour_utc") >= min_timestamp_literal(pending_rows, "target_hour_utc")
    )
    filled_rows = materialize(
        with_actuals(pending_rows, recent_grid).filter("is_filled"), "frozen"
    )
    if log.exists():
        log.upsert(filled_rows, LOG_KEY)
    return filled_rows
