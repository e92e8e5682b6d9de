"""A plain partitioned Parquet table whose writes can be safely interrupted and retried.

Every write is a single dynamic partition overwrite, so each row is encoded once. Spark writes the new partitions to a
hidden staging directory, adds a success marker, and only then moves them into place one by one. A failure before the
marker is written leaves the table unchanged. After a later failure, readers load the remaining partitions from the
staging directory, and the next writer completes the commit. Reads have no side effects. Concurrent writers are not
supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.functions.clock import utc_date, utc_month, utc_year
from morrowatt.operators.ranking import repartition_by_balanced_ranges
from morrowatt.sources.drift import (
    cast_to_double,
    conform_to_schema,
    read_with_schema_drift,
    union_by_name,
)
from morrowatt.sources.storage import Storage

STAGING_DIR_GLOB = ".spark-staging-*"
STAGED_MARK = "_SUCCESS"
RECOVERED_MARK = "_recovered.json"
WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class MissingTable(LookupError):
    """Raised when reading a table that has never been written."""


@dataclass(frozen=True)
class Partitioning:
    """Calendar-based partitioning: ``name`` is the partition column and ``period`` builds its expression."""

    name: str
    period: Callable[[], Column]


SINGLE_PARTITION = Partitioning("part", lambda: F.lit("all"))


def by_year(time: str) -> Partitioning:
    """Partition by the UTC year of a timestamp column."""
    return Partitioning("year", lambda: utc_year(time))


def by_month(time: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column."""
    return Partitioning("month", lambda: utc_month(time))


def by_day(time: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning("day", lambda: utc_date(time))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).select(), schema.toNullable()).filter(
        F.lit(False)
    )


class Table:
    """A Parquet table at ``path``, sorted by ``order`` within partitions. Without a ``schema``, drift is allowed.

    Partitions are calendar periods, so the partition count stays small regardless of data volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partitioning: Partitioning = SINGLE_PARTITION,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitioning = partitioning
        self.order = order
        self.journal_dir = f"{self.path}.journal"
        self._storage = Storage(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed write or was created externally."""
        metadata = self._last_load()
        return (
            self._storage.exists(self.path)
            if metadata is None
            else bool(metadata or self.periods())
        )

    def is_managed(self) -> bool:
        """Return whether this class wrote the table. Only managed tables may be modified."""
        return self._last_load() is not None

    def periods(self) -> list[str]:
        """Return the sorted values of the stored partitions."""
        return sorted(self._folders())

    def versions(self) -> dict[str, str | None]:
        """Map each stored partition to a version token that changes on every write to it."""
        return {
            period: self._storage.first_name(path)
            for period, path in self._folders().items()
        }

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of the rows in ``df``."""
        return sorted(
            row[0]
            for row in df.select(self.partitioning.period().cast("string"))
            .distinct()
            .collect()
        )

    def within(self, df: DataFrame, partitions: Sequence[str]) -> DataFrame:
        """Filter ``df`` to the rows that belong to the given partitions."""
        return df.filter(
            self.partitioning.period().cast("string").isin(list(partitions))
        )

    def read(
        self, partitions: Sequence[str] | None = None, numbers: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given partitions (default: all). ``numbers`` lists columns with type drift to cast to double."""
        if not self.exists():
            raise MissingTable(f"no complete table at {self.path}")
        partition_dirs = self._folders()
        if not partition_dirs and self._storage.count(self.path):
            df = self._scan([self.path], numbers)
            return df if partitions is None else self.within(df, partitions)
        if paths := [
            path
            for period, path in partition_dirs.items()
            if partitions is None or period in partitions
        ]:
            return self._scan(paths, numbers)
        return cast_to_double(
            create_empty_df(self.spark, self.schema or self._known_schema()), numbers
        )

    def read_or_empty(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with the declared schema if the table does not exist."""
        return (
            self.read(partitions)
            if self.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.update(df)

    def overwrite_periods(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``. DataFrames read earlier must be reloaded."""
        if not self.is_managed():
            if self._storage.count(self.path):
                raise FileExistsError(
                    f"{self.path} was not written as a table: import it into a lake first"
                )
            self._storage.write_note(f"{self.journal_dir}/load.json", {})
        self._finish_stopped_write()
        self._write(df)
        self._storage.write_note(
            f"{self.journal_dir}/load.json", {"schema": df.schema.jsonValue()}
        )

    def update(self, df: DataFrame, partitions: Sequence[str] | None = None) -> None:
        """Overwrite the given partitions (default: all) with ``df``, which may be derived from this table.

        Partitions with no rows in ``df`` are truncated last, so a failure may leave stale rows in them until the retry.
        """
        if partitions is not None and not partitions and self.exists():
            return
        self._finish_stopped_write()
        target_dirs = [
            path
            for period, path in self._folders().items()
            if partitions is None or period in partitions
        ]
        previous_versions = {
            path: self._storage.first_name(path) for path in target_dirs
        }
        self.overwrite_periods(df)
        for path, version in previous_versions.items():
            if self._storage.first_name(path) == version:
                empty_df = create_empty_df(self.spark, self.schema or df.schema).drop(
                    self.partitioning.name
                )
                empty_df.write.mode("overwrite").parquet(path)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with matching ``keys``. Only affected partitions are rewritten."""
        if partitions is None and self.partitioning is not SINGLE_PARTITION:
            partitions = self.periods_of(df)
        unmatched_df = self.read_or_empty(partitions).join(
            df.select(*keys).distinct(), list(keys), "left_anti"
        )
        self.update(
            unmatched_df.unionByName(conform_to_schema(df, self.schema)), partitions
        )

    def _folders(self) -> dict[str, str]:
        """Map each partition to its current directory, preferring staged data from an interrupted commit."""
        staging_dir = self._stopped_write()
        return self._folders_in(self.path) | (
            self._folders_in(staging_dir) if staging_dir else {}
        )

    def _folders_in(self, root: str) -> dict[str, str]:
        prefix = f"{self.partitioning.name}="
        return {
            name.removeprefix(prefix): f"{root}/{name}"
            for name in self._storage.names(root, f"{prefix}*")
        }

    def _scan(self, paths: Sequence[str], numbers: Sequence[str] = ()) -> DataFrame:
        if self.schema is None:
            return read_with_schema_drift(self.spark, paths, numbers)
        reader = self.spark.read.schema(self.schema)
        if paths == [self.path]:
            return reader.parquet(self.path).select(*self.schema.names)
        paths_by_root = groupby(sorted(paths), lambda path: path.rpartition("/")[0])
        dfs = [
            reader.option("basePath", root).parquet(*partition_dirs)
            for root, partition_dirs in paths_by_root
        ]
        return union_by_name([df.select(*self.schema.names) for df in dfs])

    def _known_schema(self) -> StructType:
        metadata = self._last_load()
        return (
            StructType.fromJson(metadata["schema"])
            if metadata
            else self.spark.read.parquet(self.path).schema
        )

    def _last_load(self) -> dict | None:
        """Return the last write's metadata: ``{}`` until the first write completes, or ``None`` if none was started."""
        return self._storage.read_note(f"{self.journal_dir}/load.json")

    def _stopped_write(self) -> str | None:
        """Return the staging directory of a write interrupted while committing its partitions, if any."""
        for name in self._storage.names(self.path, STAGING_DIR_GLOB):
            markers = self._storage.names(f"{self.path}/{name}", "_*")
            if (
                STAGED_MARK in markers
                and RECOVERED_MARK not in markers
                and self.is_managed()
            ):
                return f"{self.path}/{name}"
        return None

    def _finish_stopped_write(self) -> None:
        if staging_dir := self._stopped_write():
            if staged_paths := list(self._folders_in(staging_dir).values()):
                self._write(self._scan(staged_paths))
            self._storage.write_note(f"{staging_dir}/{RECOVERED_MARK}", {})

    def _write(self, df: DataFrame) -> None:
        """Write ``df``, range-partitioning by partition and sort columns so that each task writes few files."""
        part_col = self.partitioning.name
        df = (conform_to_schema(df, self.schema) if self.schema else df).withColumn(
            part_col, self.partitioning.period()
        )
        if self.partitioning is not SINGLE_PARTITION:
            df = repartition_by_balanced_ranges(
                df, [part_col, *self.order]
            ).sortWithinPartitions(part_col, *self.order)
        df.write.options(**WRITE_OPTIONS).parquet(
            self.path, "overwrite", part_col, compression="zstd"
        )
