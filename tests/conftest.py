"""Shared fixtures for the Spark session, snapshots and query results."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from morrowatt.catalog import run_query
from morrowatt.features.training import TrainingSet
from morrowatt.runtime import build_session
from morrowatt.sources.lake import Lake
from morrowatt.warehouse.marts import DEMAND_COLUMNS, Marts
from tests.awkward import ZEROS, write_edge_case_snapshot
from tests.builders import PLAUSIBLE_SAMPLE, SMALL_SPEC

CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session. Its time zone is neither UTC nor Paris, to catch results that depend on it."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sample snapshots. Dependent tests are skipped if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The edge-case snapshot: the smallest sample snapshot plus the synthetic edge-case zones."""
    output_dir = tmp_path_factory.mktemp("snapshot")
    write_edge_case_snapshot(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def plausible_dir(snapshot_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The edge-case snapshot without the ``ZEROS`` zone's history, whose labels distort any shared model."""
    output_dir = shutil.copytree(
        snapshot_dir, tmp_path_factory.mktemp(PLAUSIBLE_SAMPLE), dirs_exist_ok=True
    )
    history = pq.read_table(
        output_dir / "grid_history.parquet", filters=[("zone_id", "!=", ZEROS)]
    )
    pq.write_table(history, output_dir / "grid_history.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def feed_dir(snapshot_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The edge-case snapshot with each table split into three files. Rows are shuffled, so most arrive late."""
    output_dir = tmp_path_factory.mktemp("feeds")
    for path in Path(snapshot_dir).iterdir():
        table = pq.read_table(path)
        write_options = {
            "max_rows_per_file": len(table) // 3 + 1,
            "max_rows_per_group": len(table) // 3 + 1,
        }
        ds.write_dataset(
            table, output_dir / path.name, format="parquet", **write_options
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def marts(spark: SparkSession, snapshot_dir: str) -> Marts:
    """The hourly marts derived from the edge-case snapshot."""
    return Marts.derive(Lake(spark, snapshot_dir), [*DEMAND_COLUMNS, "co2_g_per_kwh"])


@pytest.fixture(scope="session")
def training(marts: Marts) -> TrainingSet:
    """The training set built from the edge-case snapshot's marts."""
    return TrainingSet.from_marts(marts)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that use the ``result`` fixture last, so that the others overlap with the background queries."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def running_queries(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Start the selected tests' queries up front and concurrently, since a single query leaves most cores idle."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    requested_queries = dict.fromkeys(
        params["result"] for params in test_params if "result" in params
    )
    if not requested_queries or "TEST_DATA_DIR" not in os.environ:
        yield {}
        return
    spark, samples_dir, feeds_dir = map(
        request.getfixturevalue, ("spark", "data_root", "feed_dir")
    )
    generated_dirs = {
        "": request.getfixturevalue("snapshot_dir"),
        PLAUSIBLE_SAMPLE: request.getfixturevalue("plausible_dir"),
    }

    def execute_query(query: str) -> pa.Table:
        sample, _, name = query.rpartition("/")
        input_dir = generated_dirs.get(sample, str(samples_dir / sample))
        return run_query(
            name,
            spark,
            input_dir,
            feed_dir=feeds_dir,
            spec=SMALL_SPEC,
            max_rounds=SMALL_SPEC.rounds,
        ).toArrow()

    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {name: pool.submit(execute_query, name) for name in requested_queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    request: pytest.FixtureRequest, data_root: Path, running_queries: dict[str, Future]
) -> pa.Table:
    """The output of the query selected with :func:`tests.builders.with_query_result`."""
    return running_queries[request.param].result()
