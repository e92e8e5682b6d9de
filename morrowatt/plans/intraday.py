"""Intraday pipeline that incrementally updates hourly demand between daily runs, at a fraction of a rebuild's cost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from morrowatt.ingest.arrivals import new_arrivals
from morrowatt.ingest.measurements import load_realtime, timestamped
from morrowatt.sources.lake import Lake
from morrowatt.warehouse.store import Warehouse


def run_intraday(
    spark: SparkSession, lake_dir: str, now: datetime, *, landing_dir: str | None = None
) -> DataFrame:
    """Merge new real-time downloads from the landing directory, refresh the hourly grid table and return changed rows.

    The merge and the refresh track their processed files separately, so if a run fails between the two steps, the retry
    still refreshes the same hours.
    """
    lake = Lake(spark, lake_dir)
    landed_exports = Lake(spark, landing_dir or lake.landing_dir).grid_exports
    warehouse = Warehouse(spark, lake.warehouse_dir)
    with new_arrivals(lake, "refresh", landed_exports) as pending_refresh:
        with new_arrivals(lake, "realtime", landed_exports) as pending_merge:
            load_realtime(
                lake.grid_realtime,
                pending_merge,
                now,
                f"{lake.reports_dir}/ingest/schema_drift",
            )
        return warehouse.refresh(
            lake.grid_history, lake.grid_realtime, timestamped(pending_refresh)
        )
