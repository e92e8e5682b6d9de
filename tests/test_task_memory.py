"""Test that operators that buffer rows in memory get bounded partitions, regardless of input split size."""

import pytest
from pyspark.sql import functions as F

from morrowatt.functions.clock import from_epoch_hour
from morrowatt.operators.dealing import ROWS_PER_TASK, repartition_by_row_count
from morrowatt.warehouse import staging

NUM_ROWS = ROWS_PER_TASK + 2


def create_measurement_versions_df(spark, epoch_hour_col, num_partitions):
    constants = {
        "zone_id": 1,
        "nature_rank": 3,
        "local_time_matches": True,
        "source": "realtime",
    }
    df = (
        spark.range(NUM_ROWS, numPartitions=num_partitions)
        .toDF("row_id")
        .withColumn("ts_utc", from_epoch_hour(epoch_hour_col))
    )
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_small_input_is_not_repartitioned(spark):
    df = spark.range(10)
    assert repartition_by_row_count(df, "id") is df


@pytest.mark.parametrize(("instants", "splits"), [(NUM_ROWS // 2, 1), (1, 32)])
def test_deduplication_bounds_partition_size_for_large_split_or_hot_timestamp(
    spark, monkeypatch, instants, splits
):
    session = spark.newSession()
    captured_dfs = []
    original_first_per_key = staging.first_per_key

    def spy_first_per_key(df, keys, order):
        if df.sparkSession is session:
            captured_dfs.append(df)
        return original_first_per_key(df, keys, order)

    monkeypatch.setattr(staging, "first_per_key", spy_first_per_key)
    staged_df = staging.deduplicate_measurements(
        create_measurement_versions_df(session, F.col("row_id") % instants, splits)
    )
    assert staged_df.agg(F.count("*"), F.min("row_id")).first() == (
        instants,
        NUM_ROWS - instants,
    )
    assert get_max_partition_size(*captured_dfs) < 0.75 * ROWS_PER_TASK


def test_deduplication_of_unskewed_timestamps_uses_single_bounded_shuffle(
    spark, capsys
):
    versions_df = create_measurement_versions_df(
        spark, F.shiftright("row_id", 2), 1
    ).withColumn("zone_id", F.col("row_id") % 2)
    staging.deduplicate_measurements(versions_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan
