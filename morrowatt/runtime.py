"""Session-level helpers: building a session, shared scratch space and concurrent Spark actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from morrowatt.sources.storage import Storage

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()
_scratch_parent: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("morrowatt").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to every executor.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory. Also
    sets the SparkContext's checkpoint directory if it is unset.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="morrowatt-")
            Storage(spark, root).remove_at_exit(root)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    parent_dir = _scratch_parent.get()
    scratch_dir = (
        f"{parent_dir or get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    storage = Storage(spark, scratch_dir)
    storage.make_folder(scratch_dir)
    if parent_dir is None:
        storage.remove_at_exit(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created inside the block on exit, so long-running jobs do not accumulate them."""
    scope_dir = f"{get_checkpoint_root(spark)}/scope-{uuid.uuid4().hex}"
    token = _scratch_parent.set(scope_dir)
    try:
        yield
    finally:
        _scratch_parent.reset(token)
        Storage(spark, scope_dir).remove(scope_dir)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so that it is computed only once.

    Unlike a cache, the result survives executor loss. Its size is also known to the planner, which can then
    broadcast it when it is small and split skewed join partitions when it is not.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, prefix)
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count targeting ``min_rows`` to ``max_rows`` rows per task, in full waves across the cores."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(row_count / min_rows),
            cores * math.ceil(row_count / (cores * max_rows)),
        ),
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions in a thread pool to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
