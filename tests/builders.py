"""Test data builders and shared test helpers."""

from __future__ import annotations

import json
import os
import shutil
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowatt.models.spec import ModelSpec
from morrowatt.sources.lake import SNAPSHOT_TIME
from morrowatt.sources.table import Table

NOW = SNAPSHOT_TIME
SMALL_SPEC = ModelSpec(rounds=20)
PLAUSIBLE_SAMPLE = "plausible"
HOUR = timedelta(hours=1)
QUARTER = timedelta(minutes=15)
DAY = timedelta(days=1)
PARIS_TZ = ZoneInfo("Europe/Paris")
DEFINITIVE = "Données définitives"
CONSOLIDATED = "Données consolidées"
REAL_TIME = "Données temps réel"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def with_query_result(query: str, sample: str | None = None) -> pytest.MarkDecorator:
    """Parametrize the ``result`` fixture with a query's output on ``sample`` (default: the edge-case snapshot)."""
    return pytest.mark.parametrize(
        "result", [f"{sample}/{query}" if sample else query], indirect=True
    )


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def instants(start: str, end: str, step: timedelta = HOUR) -> list[datetime]:
    """Return evenly spaced timestamps from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [at(start) + index * step for index in range((at(end) - at(start)) // step)]


def create_df(
    spark: SparkSession, records: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = [tuple(record.values()) for record in table.to_pylist()]
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [value for _, value in rows(df, order_by, column)]


def documents(directory: str | Path) -> list[dict]:
    """Read the records of a JSON report without Spark."""
    return [
        json.loads(line)
        for path in Path(directory).glob("part-*.json")
        for line in path.read_text().splitlines()
    ]


def list_parquet_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under a directory recursively. File names are unique to each write."""
    return set(Path(directory).rglob("part-*.parquet"))


def corrupt_file(path: Path) -> None:
    """Zero out a file but preserve its size and timestamps, so that a job fails only if it opens the file."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def stop_while_swapping(table: Table, written: DataFrame) -> None:
    """Simulate Spark being killed mid-commit, after deleting the first partition that ``written`` overwrites."""
    partition_col = table.partitioning.name
    staging_dir = Path(table.path, ".spark-staging-stopped")
    written.withColumn(partition_col, table.partitioning.period()).write.parquet(
        str(staging_dir), partitionBy=partition_col
    )
    shutil.rmtree(Path(table.path, min(staging_dir.glob(f"{partition_col}=*")).name))
    raise SimulatedCrash


def make_measurement(
    row_id: int,
    instant: datetime | None,
    demand: object,
    zone_id: int = 1,
    **overrides: object,
) -> dict:
    """Build a raw real-time row whose local date and time match ``instant`` unless overridden."""
    local_time = instant and instant.astimezone(PARIS_TZ)
    local_fields = (
        {"date": f"{local_time:%Y-%m-%d}", "heure": f"{local_time:%H:%M}"}
        if local_time
        else {}
    )
    key_fields = {"row_id": row_id, "zone_id": zone_id, "date_heure": instant}
    return {
        **key_fields,
        **local_fields,
        "nature": REAL_TIME,
        "consommation": demand,
        **overrides,
    }


def city(
    name: str, area_id: int = 1, request_pos: int = 0, weight: float = 1.0
) -> dict:
    """Build a row of the cities table."""
    coordinates = {"latitude": 45.0, "longitude": 2.0}
    return {
        "city": name,
        "area_id": area_id,
        "request_pos": request_pos,
        **coordinates,
        "weight": weight,
    }


def make_location_payload(
    times: Sequence[datetime | str | None], temperatures: Sequence[object]
) -> dict:
    """Build the entry for one location in a weather API response."""
    formatted_times = [
        f"{time:%Y-%m-%dT%H:%M}" if isinstance(time, datetime) else time
        for time in times
    ]
    return {"hourly": {"time": formatted_times, "temperature_2m": list(temperatures)}}


def payload(
    payload_id: int,
    body: object,
    kind: str = "archive",
    area_id: int = 1,
    fetched_at: datetime = NOW,
) -> dict:
    """Build a raw weather payload row. ``body`` is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": payload_id,
        "area_id": area_id,
        "kind": kind,
        "fetched_at": fetched_at,
        "body": text,
    }


def forecast(
    issue_date: date,
    target: datetime,
    megawatts: float,
    zone_id: int = 1,
    **overrides: object,
) -> dict:
    """Build a row for the forecast log or a forecast batch."""
    return {
        "zone_id": zone_id,
        "issue_date": issue_date,
        "issued_at": at(f"{issue_date} 09:00"),
        "target_hour_utc": target,
        "forecast_mw": megawatts,
        "naive_mw": megawatts * 1.1,
        "temperature_c": 10.0,
        "model_version": "20250101-aaaaaa",
        **overrides,
    }


def make_model_run(
    run_id: int,
    version: str,
    model_mape: float | None,
    naive_mape: float | None,
    zone_id: int = 1,
    **overrides,
) -> dict:
    """Build a candidate model's run record with the given holdout MAPE values."""
    return {
        "run_id": run_id,
        "zone_id": zone_id,
        "version": version,
        "trained_at": NOW - 30 * DAY,
        "data_until": NOW - 31 * DAY,
        "train_rows": 1000,
        "holdout": {
            "hours": 100,
            "model": {"mape": model_mape},
            "naive_last_week": {"mape": naive_mape},
        },
        "params": "{}",
        "features": ["hour"],
        "library_version": "2.4.1",
        **overrides,
    }
