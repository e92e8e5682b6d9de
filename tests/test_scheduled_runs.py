"""Test the daily and weekly pipelines and the CLI that runs them."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from morrowatt.catalog import run_query
from morrowatt.cli import STREAM_JOBS, main
from morrowatt.sources import schemas
from morrowatt.sources.lake import Lake
from morrowatt.streaming import feeds
from tests.awkward import HEALTHY, ISSUED_TODAY, RAGGED
from tests.builders import (
    NOW,
    SMALL_SPEC,
    at,
    city,
    list_parquet_files,
    documents,
    forecast,
    create_df,
    instants,
    make_location_payload,
    make_measurement,
    payload,
    rows,
    values,
)


def run(lake, command, *options):
    return main([command, lake.folder, *options, "--now", NOW.isoformat()], lake.spark)


@pytest.fixture(scope="module")
def lake(spark, snapshot_dir, tmp_path_factory):
    """Return a lake initialized from the snapshot, after one daily run."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    assert run(lake, "init", snapshot_dir) == 0
    assert run(lake, "daily", "--landing", snapshot_dir, "--trees", "1") == 0
    return lake


def test_forecast_log_is_unchanged_for_blocked_zone(spark, snapshot_dir, lake):
    before_df, after_df = (
        source_lake.forecast_log.read()
        for source_lake in (Lake(spark, snapshot_dir), lake)
    )
    assert rows(after_df.where(F.col("zone_id") == RAGGED)) == rows(
        before_df.where(F.col("zone_id") == RAGGED)
    )


def test_dashboard_has_sorted_lists_and_explicit_nulls(lake):
    zones = {
        document["zone_id"]: document for document in documents(lake.dashboard_dir)
    }
    zone = zones[HEALTHY]
    assert (zone["generated_at"], zone["backtest"]) == (
        "2025-05-03T10:00:00.000Z",
        None,
    )
    assert zone["issues"]["last_issued_local"] == "2025-05-03T12:00"
    lists_with_sort_keys = [
        (zone["chart"], "hour_utc"),
        (zone["forecasts"], "target_hour_utc"),
        (zone["live"]["days"], "day"),
    ]
    for entries, sort_key in [*lists_with_sort_keys, (zone["registry"], "trained_at")]:
        assert entries and entries == sorted(entries, key=lambda entry: entry[sort_key])
    assert (
        zone["data_quality"]["passed"] and not zones[RAGGED]["data_quality"]["passed"]
    )


def test_predict_promoted_only_skips_zones_without_promoted_model(lake):
    files_before = list_parquet_files(lake.forecast_log.path)
    assert run(lake, "predict", "--trees", "1", "--replace", "--promoted-only") == 0
    assert list_parquet_files(lake.forecast_log.path) == files_before
    reasons = {
        zone["zone_id"]: zone["reason"]
        for zone in documents(f"{lake.reports_dir}/unpromoted_zones")
    }
    assert (reasons[HEALTHY], reasons[ISSUED_TODAY]) == ("unloadable", "no_model")


def test_failures_return_nonzero_exit_code(lake, snapshot_dir, caplog):
    assert run(lake, "init", snapshot_dir) == 1
    assert "has published forecasts" in caplog.text
    assert run(lake, "test") == 1
    assert "consumption_mw between" in caplog.text
    assert run(lake, "predict", "--trees", "2") == 1
    assert "train one first" in caplog.text
    assert run(lake, "publish") == 1
    assert "no complete table" in caplog.text


def test_cli_steps_build_first_dashboard_for_new_lake(
    spark, snapshot_dir, plausible_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    snapshot = Lake(spark, snapshot_dir)
    lake.import_tables(snapshot, ["zones", "grid_realtime", "weather_archive"])
    snapshot.cities.read().toPandas().to_csv(tmp_path / "cities.csv", index=False)
    landing_args = ("--landing", snapshot_dir)
    underfit_model_args = ("--trees", "1")
    adequate_model_args = ("--trees", str(SMALL_SPEC.rounds))
    steps = [
        (0, "cities", str(tmp_path / "cities.csv")),
        (0, "ingest", *landing_args),
        (0, "build"),
        (0, "backtest", *underfit_model_args, "--start", "2025-03-01"),
        (1, "train", *underfit_model_args),
        (0, "ingest", "--full-history", "--landing", plausible_dir),
        (0, "build"),
        (0, "train", *adequate_model_args),
        (0, "predict", *adequate_model_args),
        (0, "publish", *landing_args),
        (0, "evaluate"),
        (0, "dashboard", *adequate_model_args),
    ]
    for expected_exit_code, *command in steps:
        assert run(lake, *command) == expected_exit_code, command
    (zone,) = [
        document
        for document in documents(lake.dashboard_dir)
        if document["zone_id"] == HEALTHY
    ]
    assert zone["backtest"]["test_from"].startswith("2025-03-01")
    assert zone["issues"]["last_issue_date"] == "2025-05-03"
    assert len(zone["registry"]) == 2
    trained_zones = [
        document
        for document in documents(lake.dashboard_dir)
        if document["model"] and document["registry"]
    ]
    outcomes = {
        (
            any(entry["passed"] for entry in document["registry"]),
            document["model"]["status"],
        )
        for document in trained_zones
    }
    assert outcomes == {(True, "ready"), (False, "missing")}


@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory):
    """Return a one-zone, one-city lake with a download, a weather payload and a submission in its landing directory."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("small-lake")))
    week_hours = instants("2025-04-25", "2025-05-02")
    forecast_record = forecast(date(2025, 5, 2), NOW, 110.0)
    lake.cities.overwrite(create_df(spark, [city("a")], schemas.CITIES_SCHEMA))
    lake.grid_history.overwrite(
        create_df(
            spark,
            [make_measurement(1, at("2024-06-01"), 5)],
            schemas.HISTORY_FEED_SCHEMA,
        )
    )
    lake.grid_realtime.overwrite(
        create_df(
            spark,
            [make_measurement(9, hour, 100.0) for hour in week_hours],
            schemas.REALTIME_FEED_SCHEMA,
        )
    )
    lake.weather_archive.overwrite(
        create_df(
            spark,
            [(hour, "a", 9.0) for hour in week_hours],
            schemas.WEATHER_ARCHIVE_SCHEMA,
        )
    )
    lake.forecast_log.overwrite(
        create_df(spark, [forecast_record], schemas.FORECAST_LOG_SCHEMA)
    )
    records_by_feed = {
        feeds.DOWNLOADS_FEED: [
            make_measurement(1, hour, "200", fetched_at=NOW)
            for hour in (week_hours[-1], NOW)
        ],
        feeds.WEATHER_PAYLOADS_FEED: [payload(1, make_location_payload([NOW], [9]))],
        feeds.SUBMISSIONS_FEED: [{**forecast_record, "batch_id": 1}],
    }
    for feed, records in records_by_feed.items():
        create_df(spark, records, feed.schema).write.parquet(
            f"{lake.landing_dir}/{feed.table}.parquet"
        )
    return lake


def get_stream_result(lake, job):
    assert run(lake, "stream", job) == 0
    return STREAM_JOBS[job](lake, f"{lake.folder}/streams/{job}").result()


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_processes_existing_lake_and_landing_data(small_lake, job):
    expected_counts = {
        "realtime": 168 + 1,
        "hourly-demand": 168 + 1,
        "level": 1 + 2 * (168 - 150),
        "smoothing": 168,
    }
    assert get_stream_result(small_lake, job).count() == expected_counts.get(job, 1)


@pytest.mark.parametrize("name", ["stream_rolling_level"])
def test_empty_input_tables_produce_empty_result(spark, snapshot_dir, tmp_path, name):
    for path in Path(snapshot_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), tmp_path / path.name)
    assert run_query(name, spark, str(tmp_path)).isEmpty()
