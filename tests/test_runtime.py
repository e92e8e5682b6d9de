"""Test scratch directories and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from morrowatt.runtime import (
    get_checkpoint_root,
    run_concurrently,
    materialize,
    create_scratch_dir,
)
from tests.builders import SimulatedCrash


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_root = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(checkpoint_root in path for path in materialized_df.inputFiles())
    first_dir = Path(create_scratch_dir(spark, "same"))
    second_dir = Path(create_scratch_dir(spark, "same"))
    assert first_dir != second_dir and first_dir.parent == second_dir.parent == Path(
        checkpoint_root
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    def failing_action():
        raise SimulatedCrash

    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, [spark.range(5).count, failing_action])
