"""Test which partitions a table write modifies and how tables recover from interrupted writes."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from morrowatt.sources.schemas import LONG, TIMESTAMP, build_schema
from morrowatt.sources.table import Table, by_month
from tests.builders import (
    SimulatedCrash,
    at,
    list_parquet_files,
    create_df,
    rows,
    stop_while_swapping,
)

SCHEMA = build_schema(ts=TIMESTAMP, value=LONG)
JANUARY = at("2025-01-05")
FEBRUARY = at("2025-02-01")
LATE_FEBRUARY = at("2025-02-28 23:59")
MARCH = at("2025-03-01")
INITIAL_ROWS = [(JANUARY, 1), (FEBRUARY, 2), (LATE_FEBRUARY, 3)]


def open_table(spark, path):
    return Table(spark, str(path), SCHEMA, by_month("ts"), ["ts"])


def create_failing_df(spark):
    return (
        create_df(spark, [(FEBRUARY, 0)], SCHEMA)
        .repartition(2)
        .withColumn("value", F.raise_error("stop").cast("long"))
    )


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = open_table(spark, tmp_path / "table")
    seeded_table.overwrite(create_df(spark, reversed(INITIAL_ROWS), SCHEMA))
    return seeded_table


def test_partitions_by_utc_month_with_sorted_compressed_files(table):
    assert table.periods() == ["2025-01", "2025-02"]
    (february_file,) = list_parquet_files(f"{table.path}/month=2025-02")
    assert pq.ParquetFile(february_file).read()["value"].to_pylist() == [2, 3]
    assert (
        pq.ParquetFile(february_file).metadata.row_group(0).column(0).compression
        == "ZSTD"
    )
    assert len(table.read(["2025-01", "2030-01"]).inputFiles()) == 1


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    january_files = list_parquet_files(f"{table.path}/month=2025-01")
    for _ in range(2):
        table.upsert(create_df(spark, [(FEBRUARY, 20), (MARCH, 40)], SCHEMA), ["ts"])
        assert rows(table.read()) == [
            (JANUARY, 1),
            (FEBRUARY, 20),
            (LATE_FEBRUARY, 3),
            (MARCH, 40),
        ]
    assert list_parquet_files(f"{table.path}/month=2025-01") == january_files
    assert not list_parquet_files(f"{table.path}.journal")


def test_update_can_empty_partition(spark, table):
    table.update(create_df(spark, [(MARCH, 4)], SCHEMA), ["2025-02", "2025-03"])
    assert rows(table.read()) == [(JANUARY, 1), (MARCH, 4)]


@pytest.mark.parametrize(
    "write",
    [Table.overwrite, Table.overwrite_periods, partial(Table.upsert, keys=["ts"])],
)
def test_failed_write_leaves_table_unchanged_and_next_write_preserves_data(
    spark, table, write
):
    with pytest.raises(Exception, match="stop"):
        write(table, create_failing_df(spark))
    reopened_table = open_table(spark, table.path)
    assert rows(reopened_table.read()) == INITIAL_ROWS
    reopened_table.upsert(create_df(spark, [(MARCH, 4)], SCHEMA), ["ts"])
    assert rows(reopened_table.read()) == [*INITIAL_ROWS, (MARCH, 4)]


@pytest.mark.parametrize("periods", [["2025-02"], None])
def test_update_recovers_from_crash_during_partition_swap(
    spark, table, monkeypatch, periods
):
    monkeypatch.setattr(table, "_write", partial(stop_while_swapping, table))
    with pytest.raises(SimulatedCrash):
        table.update(table.read(periods).replace(2, 20), periods)

    reopened_table = open_table(spark, table.path)
    files_after_crash = list_parquet_files(table.path)
    assert rows(reopened_table.read()) == [
        (JANUARY, 1),
        (FEBRUARY, 20),
        (LATE_FEBRUARY, 3),
    ]
    assert list_parquet_files(table.path) == files_after_crash
    reopened_table.upsert(create_df(spark, [(JANUARY, 10)], SCHEMA), ["ts"])
    assert rows(spark.read.parquet(table.path), "ts", "value") == [
        (JANUARY, 10),
        (FEBRUARY, 20),
        (LATE_FEBRUARY, 3),
    ]
    reopened_table.upsert(create_df(spark, [(FEBRUARY, 21)], SCHEMA), ["ts"])
    assert (FEBRUARY, 21) in rows(open_table(spark, table.path).read())


def test_upsert_writes_table_parquet_once(spark, table, monkeypatch):
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, *args, **kwargs):
        written_paths.append(path)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    table.upsert(create_df(spark, [(FEBRUARY, 20)], SCHEMA), ["ts"])
    assert [path for path in written_paths if path.startswith(table.path)] == [
        table.path
    ]


def test_unpartitioned_table_can_be_updated_from_itself_and_emptied(spark, tmp_path):
    unpartitioned_table = Table(spark, str(tmp_path / "whole"), SCHEMA)
    unpartitioned_table.overwrite(create_df(spark, INITIAL_ROWS, SCHEMA))
    unpartitioned_table.update(unpartitioned_table.read().filter("value > 1"))
    assert rows(unpartitioned_table.read()) == INITIAL_ROWS[1:]
    unpartitioned_table.update(unpartitioned_table.read().filter("value > 9"))
    assert unpartitioned_table.exists() and unpartitioned_table.read().isEmpty()


def test_read_or_empty_returns_empty_df_for_missing_table(spark, tmp_path):
    missing_table = open_table(spark, tmp_path / "missing")
    assert not missing_table.exists()
    assert missing_table.read_or_empty().columns == SCHEMA.names
    assert missing_table.read_or_empty().isEmpty()


def test_single_file_table_can_be_read_by_period_but_not_updated(spark, tmp_path):
    path = Path(tmp_path, "plain.parquet")
    pq.write_table(create_df(spark, INITIAL_ROWS, SCHEMA).toArrow(), path)
    single_file_table = open_table(spark, path)
    assert rows(single_file_table.read(["2025-01"])) == [(JANUARY, 1)]
    with pytest.raises(FileExistsError, match="import it"):
        single_file_table.upsert(create_df(spark, [(MARCH, 4)], SCHEMA), ["ts"])
    assert list(tmp_path.iterdir()) == [path]
