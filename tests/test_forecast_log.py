"""Tests for the write-once forecast log and the scores derived from it."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from morrowatt.forecasts.log import persist_actuals, publish
from morrowatt.forecasts.queries import freeze_actuals
from morrowatt.sources import schemas
from morrowatt.sources.lake import open_forecast_log
from tests.builders import (
    HOUR,
    at,
    list_parquet_files,
    documents,
    forecast,
    create_df,
    rows,
    values,
)

ISSUED = date(2025, 5, 1)
TARGET = at("2025-05-02 10:00")


@pytest.fixture
def log(spark, tmp_path):
    return open_forecast_log(spark, str(tmp_path / "log"))


@pytest.fixture
def report_dir(tmp_path):
    return str(tmp_path / "report")


def create_forecast_batch(spark, batch_id, forecasts_mw, is_repair=None):
    batch_fields = {"batch_id": batch_id, "is_repair": is_repair}
    records = [
        forecast(ISSUED, TARGET + hour * HOUR, value, **batch_fields)
        for hour, value in enumerate(forecasts_mw)
    ]
    return create_df(spark, records, schemas.FORECAST_BATCHES_SCHEMA)


def create_actuals_df(spark, *hourly_values):
    records = [
        (1, TARGET + hour * HOUR, *pair) for hour, pair in enumerate(hourly_values)
    ]
    return create_df(
        spark,
        records,
        "zone_id long, hour_utc timestamp, consumption_mw double, benchmark_mw double",
    )


def test_only_repair_overwrites_published_forecast(spark, log, report_dir):
    publish(log, create_forecast_batch(spark, 1, [100.0, 200.0]), report_dir)
    persist_actuals(log, create_actuals_df(spark, (90.0, 95.0)))
    files_before = list_parquet_files(log.path)
    assert publish(
        log, create_forecast_batch(spark, 2, [1100.0, 1200.0, 1300.0]), report_dir
    ).isEmpty()
    assert list_parquet_files(log.path) == files_before

    publish(log, create_forecast_batch(spark, 4, [150.0], is_repair=True), report_dir)
    assert rows(log.read(), "forecast_mw", "actual_mw", "batch_id") == [
        (150.0, None, 4)
    ]
    assert [
        (report["batch_id"], report["replaced_rows"])
        for report in documents(report_dir)
    ] == [(4, 2)]


def test_stale_or_replayed_repair_does_not_overwrite_later_updates(
    spark, log, report_dir
):
    repair_df = create_forecast_batch(spark, 4, [150.0], is_repair=True)
    publish(log, repair_df, report_dir)
    persist_actuals(log, create_actuals_df(spark, (90.0, 95.0)))
    publish(
        log,
        repair_df.union(create_forecast_batch(spark, 3, [1.0], is_repair=True)),
        report_dir,
    )
    assert rows(log.read(), "forecast_mw", "actual_mw") == [(150.0, 90.0)]


def test_stale_repair_does_not_overwrite_later_manual_repair(spark, log, report_dir):
    repair_df = create_forecast_batch(spark, 5, [100.0], is_repair=True)
    for batch_df in (
        repair_df,
        *(
            create_forecast_batch(spark, None, [forecast_mw], is_repair=True)
            for forecast_mw in (150.0, 200.0)
        ),
    ):
        publish(log, batch_df, report_dir)
    persist_actuals(log, create_actuals_df(spark, (90.0, 95.0)))
    assert publish(log, repair_df, report_dir).isEmpty()
    assert rows(log.read(), "forecast_mw", "actual_mw") == [(200.0, 90.0)]
    publish(log, create_forecast_batch(spark, 6, [300.0], is_repair=True), report_dir)
    assert rows(log.read(), "forecast_mw", "actual_mw") == [(300.0, None)]
