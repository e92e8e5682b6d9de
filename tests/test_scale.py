"""Test the query plan properties needed to handle key skew and a 1000x increase in data volume."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from morrowatt.catalog import run_query
from morrowatt.features.demand import with_demand_features
from morrowatt.features.table import build_features
from morrowatt.functions.clock import from_epoch_hour
from morrowatt.operators.blocks import HOURS_PER_TASK, HourBlocks, compute_series_spans
from morrowatt.operators.ranking import repartition_by_balanced_ranges
from morrowatt.runtime import materialize
from morrowatt.warehouse.staging import deduplicate_measurements

UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def fixed_partitions(spark):
    """Return a session with AQE partition coalescing disabled, so small data is partitioned like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def plans_of(spark, snapshot_dir, monkeypatch):
    """Return a function that collects the physical plans of a query's result and of its intermediate writes."""
    session = spark.newSession()
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def spy_parquet(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def collect_plans(query_name):
        captured_dfs.append(run_query(query_name, session, snapshot_dir))
        session_dfs = [df for df in captured_dfs if df.sparkSession is session]
        return "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in session_dfs
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return collect_plans


def test_feature_plan_has_no_unscalable_nodes(marts, capsys):
    plan = get_query_plan(build_features(marts), capsys)
    assert [node for node in UNSCALABLE_PLAN_NODES if node in plan] == []


def test_single_long_series_is_distributed_across_all_partitions(fixed_partitions):
    hourly_df = fixed_partitions.range(130_000).select(
        F.lit(1).alias("zone_id"),
        from_epoch_hour("id").alias("hour_utc"),
        F.lit(1.0).alias("consumption_mw"),
    )
    partition_counts = (
        with_demand_features(hourly_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("level_7d").alias("n"))
        .collect()
    )
    assert (
        len(partition_counts) == 8
        and max(row.n for row in partition_counts) < 130_000 / 4
    )


@pytest.mark.parametrize("waves", [1, 3])
def test_resample_partition_count_scales_with_hours_regardless_of_input_size(
    spark, waves
):
    num_partitions = waves * spark.sparkContext.defaultParallelism
    endpoints_col = F.explode(F.lit([1, HOURS_PER_TASK]).cast("array<long>")).alias(
        "hour"
    )
    points_df = (
        spark.range(num_partitions)
        .select("id", endpoints_col)
        .withColumn("hour_utc", from_epoch_hour("hour"))
    )
    hourly_df = HourBlocks(["id"]).resample(
        points_df, compute_series_spans(points_df, ["id"]), {"mean": F.avg("hour")}
    )
    assert hourly_df.rdd.getNumPartitions() == num_partitions


def test_deduplicates_million_versions_of_one_timestamp(spark):
    constants = {
        "zone_id": 1,
        "nature_rank": 3,
        "local_time_matches": True,
        "source": "realtime",
    }
    versions_df = (
        spark.range(1_000_000)
        .toDF("row_id")
        .withColumns({name: F.lit(v) for name, v in constants.items()})
    )
    staged_df = deduplicate_measurements(
        versions_df.withColumn("ts_utc", from_epoch_hour(F.col("row_id") * 0))
    )
    assert [row.row_id for row in staged_df.collect()] == [999_999]


def test_balanced_range_partitioning_splits_hot_key(fixed_partitions):
    keys_df = fixed_partitions.range(90_000, numPartitions=24).select(
        F.greatest("id", F.lit(30_000)).alias("key")
    )
    partition_counts = (
        repartition_by_balanced_ranges(keys_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 90_000 / 5


def test_skew_join_splits_hot_timestamp_when_lookup_is_materialized(
    fixed_partitions, capsys
):
    fixed_partitions.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    fixed_partitions.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    fixed_partitions.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    fixed_partitions.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    raw_df = fixed_partitions.range(90_000).withColumn(
        "instant", F.greatest("id", F.lit(80_000))
    )
    matched_df = raw_df.join(
        materialize(raw_df.select("instant").distinct(), "instants"),
        "instant",
        "left_semi",
    )
    assert len(matched_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(matched_df, capsys)
