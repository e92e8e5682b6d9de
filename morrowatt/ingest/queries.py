"""Ingestion queries over a snapshot directory. Queries that write data use a working copy of the snapshot."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.functions.clock import utc_date, utc_midnight, utc_month, utc_year
from morrowatt.runtime import create_scratch_dir
from morrowatt.sources.drift import conform_to_schema, union_by_name
from morrowatt.sources.lake import SNAPSHOT_TIME, Lake
from morrowatt.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema

# Tables that exist in the lake before the daily downloads are merged.
PREEXISTING_TABLES = ("cities", "grid_realtime", "weather_archive", "weather_forecasts")

# Measures whose type differs between measurement files, or that are missing from some of them.
SCHEMA_DRIFT_COLUMNS = (
    "consommation",
    "eolien",
    "ech_comm_allemagne_belgique",
    "hydraulique_fil_eau_eclusee",
    "eolien_offshore",
    "stockage_batterie",
    "destockage_batterie",
)
MERGED_SCHEMA = build_schema(
    row_id=LONG,
    zone_id=LONG,
    month=STRING,
    date_heure=TIMESTAMP,
    heure=STRING,
    consommation=DOUBLE,
    prevision_j1=LONG,
    eolien=DOUBLE,
    hydraulique_fil_eau_eclusee=DOUBLE,
    destockage_batterie=STRING,
)


def read_drifting_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three measurement tables, casting the columns affected by schema drift to double."""
    lake = Lake(spark, data_dir)
    tables = {
        "grid_history": lake.grid_history,
        "grid_realtime": lake.grid_realtime,
        "grid_exports": lake.grid_exports,
    }
    columns = ("row_id", "zone_id", "date_heure", *SCHEMA_DRIFT_COLUMNS)
    return union_by_name(
        [
            table.read(numbers=SCHEMA_DRIFT_COLUMNS).select(
                F.lit(source).alias("source"), *columns
            )
            for source, table in tables.items()
        ]
    )
