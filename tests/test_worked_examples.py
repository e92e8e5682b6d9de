"""Test edge cases of checks, scores and reports on small synthetic inputs with hand-computed expected results."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from morrowatt.catalog import run_query
from morrowatt.sources import schemas
from morrowatt.warehouse.staging import RAW_MEASURE_COLUMNS
from tests.builders import (
    CONSOLIDATED,
    DAY,
    DEFINITIVE,
    HOUR,
    at,
    city,
    forecast,
    instants,
    make_measurement,
    rows,
)

GRID_SCHEMA = schemas.build_schema(
    schemas.REALTIME_FEED_SCHEMA, **dict.fromkeys(RAW_MEASURE_COLUMNS, schemas.DOUBLE)
)
TABLE_SCHEMAS = {
    "zones": schemas.ZONES_SCHEMA,
    "cities": schemas.CITIES_SCHEMA,
    "grid_history": GRID_SCHEMA,
    "grid_realtime": GRID_SCHEMA,
    "grid_exports": schemas.EXPORT_FEED_SCHEMA,
    "weather_archive": schemas.WEATHER_ARCHIVE_SCHEMA,
    "weather_forecasts": schemas.WEATHER_FORECASTS_SCHEMA,
    "forecast_log": schemas.FORECAST_LOG_SCHEMA,
    "model_runs": schemas.MODEL_RUNS_SCHEMA,
}
ISSUED = date(2025, 4, 14)
NOON = at("2025-04-15 10:00")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given rows, with other tables empty. Floats are rounded to nine decimals."""

    def run(query_name, **tables):
        for name, schema in TABLE_SCHEMAS.items():
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in tables.pop(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                tmp_path / f"{name}.parquet",
            )
        assert not tables
        result_rows = rows(run_query(query_name, spark, str(tmp_path)))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        ]

    return run


def make_measurement_series(start, demands, zone_id=1, step=HOUR, **extra_fields):
    return [
        make_measurement(n, start + n * step, demand, zone_id, **extra_fields)
        for n, demand in enumerate(demands)
    ]


def test_issue_hours_check_expects_23_or_25_hours_for_dst_transitions(answer):
    autumn = date(2024, 10, 26)
    spring = date(2025, 3, 29)
    log = [
        forecast(autumn, hour, 1.0)
        for hour in instants("2024-10-26 22:00", "2024-10-27 22:00")
    ]
    log += [
        forecast(spring, hour, 1.0)
        for hour in instants("2025-03-29 23:00", "2025-03-30 23:00")
    ]
    assert answer("check_issue_hours", forecast_log=log) == [
        (1, autumn, at("2024-10-26 22:00"), at("2024-10-27 22:00"), 25, 24, 1, 0),
        (1, spring, at("2025-03-29 23:00"), at("2025-03-30 21:00"), 23, 24, 0, 1),
    ]


def make_scoring_tables():
    """Build input tables for the scoring tests, starting at the last local hour of March.

    Actuals cover two consolidated hours, then a real-time hour, an interpolated hour and a zero-demand hour.
    """
    start = at("2025-03-31 21:00")
    log = [
        forecast(
            date(2025, 3, 30), start + n * HOUR, 110.0, naive_mw=80.0, actual_mw=1.0
        )
        for n in range(6)
    ]
    return {
        "forecast_log": log,
        "grid_history": make_measurement_series(
            start, [100, 50], nature=CONSOLIDATED, prevision_j1=999
        ),
        "grid_realtime": make_measurement_series(
            start + 2 * HOUR, [200, None, 0], prevision_j1=210
        ),
    }


def test_scorecard_excludes_interpolated_hours_and_ratios_exclude_zero_actuals(answer):
    assert answer("forecast_scorecard", **make_scoring_tables()) == [
        (1, "benchmark", 2, 5, 110, 5),
        (1, "model", 4, pytest.approx(175 / 3), 67.5, pytest.approx(85 / 3)),
        (1, "model_on_realtime", 2, 45, 100, -45),
        (1, "naive", 4, pytest.approx(140 / 3), 62.5, pytest.approx(-20 / 3)),
        (1, "naive_on_realtime", 2, 60, 100, -60),
    ]


def test_mixed_month_scores_benchmark_on_realtime_hours_only(answer):
    assert answer("monthly_scores", **make_scoring_tables()) == [
        (1, "2025-03", 1, 0, 10, 20, None, "consolidated"),
        (1, "2025-04", 3, 2, 82.5, 60, 5, "real time"),
    ]


def test_benchmark_is_scored_per_data_version(answer):
    result = answer("benchmark_bias_by_version", **make_scoring_tables())
    assert result == [(1, 2, 2, 1398.5, 1398.5, 924), (1, 3, 2, 5, 5, 110)]


def test_naive_baseline_uses_interpolated_hours_as_inputs_but_not_as_actuals(answer):
    realtime = make_measurement_series(
        NOON - 7 * DAY, [80, None, 120, 7, 30]
    ) + make_measurement_series(NOON, [100, 50, 100, None, 0])
    result = answer("naive_baseline_daily", grid_realtime=realtime)
    assert result == [
        (1, date(2025, 4, 15), 4, pytest.approx(140 / 3), 30, pytest.approx(100 / 3))
    ]


def test_error_breakdown_aggregates_subtotals_and_excludes_ties_from_wins(answer):
    days = [
        ("05-01", 110.0, 90.0, 100.0),
        ("05-02", 95.0, 130.0, 100.0),
        ("05-03", 1.0, 2.0, 0.0),
    ]
    log = [
        forecast(
            ISSUED, at(f"2025-{day} 07:00"), predicted, naive_mw=naive, actual_mw=actual
        )
        for day, predicted, naive, actual in days
    ]
    scores = {
        "all": (2, 7.5, 20, 2.5, 1),
        "bridge": (1, 5, 30, -5, 1),
        "holiday": (1, 10, 10, 10, 0),
    }
    expected = [
        (1, day_type, hour, *score)
        for day_type, score in scores.items()
        for hour in ("09", "all")
    ]
    assert answer("error_breakdown", forecast_log=log) == expected


def test_revised_scores_require_consolidated_hours_and_prefer_frozen_benchmark(answer):
    benchmarks = [{"benchmark_mw": 1.0, "benchmark_published_mw": 100.0}, {}, {}]
    log = [
        forecast(ISSUED, NOON + n * HOUR, 110.0, actual_mw=100.0, **benchmark_fields)
        for n, benchmark_fields in enumerate(benchmarks)
    ]
    grid_tables = {
        "grid_history": make_measurement_series(NOON, [125, 110], nature=CONSOLIDATED),
        "grid_realtime": make_measurement_series(NOON, [9, 9, 9]),
    }
    assert answer("frozen_versus_revised_scores", forecast_log=log, **grid_tables) == [
        (1, 2, 17.5, 10, 6, 0, 20)
    ]


def test_train_serve_skew_is_current_input_minus_logged_input(answer):
    result = answer(
        "train_serve_skew",
        zones=[(1, "one", 1)],
        cities=[city("a")],
        forecast_log=[
            forecast(ISSUED, NOON + n * HOUR, 1, zone, naive_mw=100)
            for n in range(3)
            for zone in (1, 2)
        ],
        grid_realtime=make_measurement_series(NOON - 7 * DAY, [106, 98]),
        weather_archive=[(NOON + 2 * HOUR, "a", 8.5)],
    )
    assert result == [
        (1, ISSUED, 3, 2, 2, 4, 1, -1.5, 1.5),
        (2, ISSUED, 3, 0, None, None, 0, None, None),
    ]


def test_aligned_series_spans_demand_and_temperature_time_ranges(answer):
    result = answer(
        "align_series",
        zones=[(1, "one", 1)],
        cities=[city("a")],
        grid_realtime=[
            *make_measurement_series(NOON, [5], prevision_j1=6),
            *make_measurement_series(NOON, [7], 2),
        ],
        weather_archive=[(NOON - HOUR, "a", 1.0), (NOON + 2 * HOUR, "a", 2.0)],
    )
    assert result == [
        (1, NOON - HOUR, None, None, None, False, 1),
        (1, NOON, 5, 6, 3, False, None),
        (1, NOON + HOUR, None, None, None, False, None),
        (1, NOON + 2 * HOUR, None, None, None, False, 2),
        (2, NOON, 7, None, 3, False, None),
    ]


def test_revision_gap_compares_latest_non_null_measurements_by_local_month(answer):
    start = at("2025-03-31 21:00")
    history = [
        *make_measurement_series(start, [5, 1, 90]),
        make_measurement(8, start + HOUR, 130),
        make_measurement(9, start + HOUR, None),
    ]
    result = answer(
        "revision_gap_monthly",
        grid_history=history,
        grid_realtime=make_measurement_series(start, [0, 100, 100, 7]) * 2,
    )
    assert result == [
        (1, "2025-03", 1, 5, 0, None, 5),
        (1, "2025-04", 2, 110, 100, 10, 30),
    ]


def test_weather_lead_times_are_utc_days_and_can_be_negative(answer):
    hours = [at("2025-04-15"), at("2025-04-15 23:00")]
    forecasts = [
        (hours[0], "a", 17.0, ISSUED),
        (hours[1], "a", 9.0, ISSUED),
        (hours[0], "a", 8.0, ISSUED + 2 * DAY),
    ]
    result = answer(
        "weather_error_by_lead",
        weather_archive=[(hour, "a", 10.0) for hour in hours] * 2,
        weather_forecasts=[*forecasts, forecasts[0], (hours[0], "A", 0.0, ISSUED)],
    )
    assert result == [("a", -1, 1, -2, 2, 2), ("a", 1, 2, 3, 4, 5)]


def test_production_mix_counts_complete_hours_and_weights_carbon_by_production(answer):
    production_by_source = {
        "nucleaire": 40,
        "eolien": 4,
        "solaire": 3,
        "hydraulique": 2,
        "gaz": 20,
        "charbon": 25,
        "bioenergies": 1,
    }
    hourly_fields = [
        {"fioul": 5, "taux_co2": 10},
        {"fioul": 205, "taux_co2": 50},
        {"fioul": 5},
        {"taux_co2": 99},
    ]
    realtime = [
        make_measurement(n, NOON + n * HOUR, 1, **production_by_source, **fields)
        for n, fields in enumerate(hourly_fields)
    ]
    assert answer("production_mix_monthly", grid_realtime=realtime) == [
        (1, "2025-04", 3, 120, 12, 9, 6, 60, 290, 3, 0.06, 40)
    ]


def test_coverage_breaks_mode_ties_with_larger_point_count(answer):
    result = answer(
        "coverage_monthly",
        zones=[(1, "one", 1)],
        cities=[city("a")],
        grid_history=make_measurement_series(
            NOON, [1, 1], step=timedelta(minutes=30), nature=DEFINITIVE
        ),
        grid_realtime=make_measurement_series(NOON + 2 * HOUR, [1, None, None]),
        weather_archive=[(NOON, "a", 1.0)],
    )
    assert result == [(1, "2025-04", 5, 2, 1, 2, 2, 1, 1, 0, 1, 4)]


def test_gap_causes_identify_sole_missing_city_and_its_misspellings(answer):
    cities_by_hour = [("a", "b", "c"), ("a", "b", " C"), ("a",)]
    archive = [
        (NOON + n * HOUR, name, 1.0)
        for n, names in enumerate(cities_by_hour)
        for name in names
    ]
    result = answer(
        "temperature_gap_causes",
        cities=[city(name) for name in "abc"],
        weather_archive=archive,
    )
    assert result == [("a", 1, 3, 0, 0, 0), ("b", 1, 3, 1, 0, 0), ("c", 1, 3, 2, 1, 1)]


def test_peak_accuracy_requires_complete_days_and_breaks_ties_by_earliest_hour(answer):
    hours = instants("2025-04-14 22:00", "2025-04-15 22:00")
    predicted = {9: 90, 20: 90}
    measured = {7: 100, 8: 100}
    log = [
        forecast(
            ISSUED,
            hour,
            predicted.get(n, 1),
            zone,
            actual_mw=measured.get(n, 1) if (zone, n) != (2, 0) else None,
        )
        for n, hour in enumerate(hours)
        for zone in (1, 2)
    ]
    assert answer("peak_accuracy_daily", forecast_log=log) == [
        (1, ISSUED, 100, 90, -10, hours[7], 2)
    ]
