"""Tests that features depend only on permitted inputs."""

from dataclasses import replace
from datetime import date

import pytest

from morrowatt.features.demand import with_demand_features
from morrowatt.features.table import build_features, build_target_day_features
from morrowatt.features.training import TrainingSet, recency_weight
from morrowatt.functions.clock import target_day_bounds
from tests.builders import DAY, HOUR, NOW, at, create_df, values


def test_level_7d_requires_150_observations_lagged_two_days(spark):
    records = [(1, NOW + hour * HOUR, float(hour)) for hour in range(216)]
    demand_df = create_df(
        spark, records, "zone_id long, hour_utc timestamp, consumption_mw double"
    )
    levels = values(with_demand_features(demand_df), "level_7d", "hour_utc")
    assert (levels[196], levels[197], levels[215]) == (None, 74.5, 83.5)


def test_recency_weight_uses_whole_elapsed_days(spark):
    hours_df = create_df(
        spark,
        [(NOW - 1461 * DAY,), (NOW - DAY,), (NOW - 23 * HOUR,)],
        "hour_utc timestamp",
    )
    weights = values(
        hours_df.withColumn("weight", recency_weight(NOW)), "weight", "hour_utc"
    )
    assert weights == pytest.approx([0.25, 0.5 ** (1 / 730.5), 1.0])


def test_holdout_starts_at_utc_midnight_eight_weeks_before_latest_row(spark):
    hours = [at("2025-03-07 23:00"), at("2025-03-08"), NOW]
    train, holdout = TrainingSet.of(
        create_df(spark, zip(hours), "hour_utc timestamp")
    ).split()
    assert (train.size, train.rows.count(), train.newest) == (1, 1, hours[0])
    assert (holdout.size, holdout.rows.count(), holdout.newest) == (2, 2, NOW)
