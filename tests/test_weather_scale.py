"""Test the join strategy and partitioning used for weather readings."""

from pyspark.sql import functions as F

from morrowatt.functions.clock import from_epoch_hour
from morrowatt.runtime import materialize
from morrowatt.warehouse.marts import compute_weighted_area_temperature
from morrowatt.warehouse.staging import MAX_READINGS_PER_TASK, merge_temperature_sources


def readings(spark, num_rows, num_cities):
    time_col = from_epoch_hour(F.floor(F.col("id") / num_cities)).alias("time_utc")
    return spark.range(num_rows).select(
        time_col,
        F.hex(F.col("id") % num_cities).alias("city"),
        F.lit(1.5).alias("temperature"),
    )


def test_materialized_readings_are_not_broadcast_in_city_join(spark, capsys):
    cities_df = materialize(
        spark.range(1000).selectExpr(
            "hex(id) AS city", "id AS area_id", "1d AS weight"
        ),
        "cities",
    )
    readings_df = materialize(
        readings(spark, 300_000, 1000).withColumnRenamed("time_utc", "hour_utc"),
        "readings",
    )
    temperature_counts_df = (
        compute_weighted_area_temperature(readings_df, cities_df)
        .groupBy("temperature_c")
        .count()
    )
    assert temperature_counts_df.collect() == [(1.5, 300_000)]
    temperature_counts_df.explain()
    assert "BuildLeft" not in capsys.readouterr().out


def test_staging_partition_count_scales_with_reading_count(spark):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    archive_df = readings(spark, num_partitions * MAX_READINGS_PER_TASK // 2 + 1, 1000)
    staged_df = merge_temperature_sources(
        archive_df, archive_df.limit(0).withColumn("issued", F.current_date())
    )
    assert staged_df.rdd.getNumPartitions() == num_partitions
