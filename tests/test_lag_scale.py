"""Tests for how hourly rows are partitioned for lag computations."""

import pytest
from pyspark.sql import functions as F

from morrowatt.features.table import build_lagged_axis, compute_zone_spans
from morrowatt.forecasts.scoring import compute_naive_daily_scores
from morrowatt.functions.clock import from_epoch_hour
from morrowatt.operators.blocks import HOURS_PER_TASK


def create_grid_df(hours_df):
    constants = {
        "area_id": 1,
        "consumption_mw": 5.0,
        "benchmark_mw": 5.0,
        "nature_rank": 1,
        "is_interpolated": False,
    }
    grid_df = hours_df.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    return grid_df.withColumn("hour_utc", from_epoch_hour("hour"))


@pytest.mark.parametrize("waves", [1, 2])
def test_lag_partition_count_scales_with_hours_not_input_bytes(spark, waves):
    num_partitions = waves * spark.sparkContext.defaultParallelism
    boundary_hours = F.explode(F.lit([1, HOURS_PER_TASK]).cast("array<long>"))
    grid_df = create_grid_df(
        spark.range(num_partitions).toDF("zone_id").withColumn("hour", boundary_hours)
    )
    assert (
        build_lagged_axis(
            grid_df, compute_zone_spans(grid_df, grid_df)
        ).rdd.getNumPartitions()
        == num_partitions
    )


def test_naive_scores_use_requested_partition_count_without_changing_results(
    spark, capsys
):
    grid_df = create_grid_df(
        spark.range(5000).toDF("hour").withColumn("zone_id", F.lit(1))
    )
    grid_df = grid_df.withColumn("consumption_mw", F.pow(2, F.col("hour") % 5))
    scores_df = compute_naive_daily_scores(grid_df, 13)
    scores_df.explain()
    assert ", 13), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(scores_df.collect()) == sorted(
        compute_naive_daily_scores(grid_df).collect()
    )
