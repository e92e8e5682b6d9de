"""Read Parquet files with schema drift as a single table.

Spark's own schema merging accepts added columns but fails when a column is a string in one file and numeric in another.
Files are therefore grouped by schema, each group is scanned with its own types, and the groups are unioned by name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from urllib.parse import quote

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from morrowatt.functions.numbers import to_finite_double
from morrowatt.runtime import run_concurrently
from morrowatt.sources.storage import list_files


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def cast_to_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns from any type to finite doubles. Missing columns are added as nulls."""
    types = {field.name: field.dataType for field in df.schema}
    null_col = F.lit(None).cast("double")
    return df.withColumns(
        {
            c: to_finite_double(quoted_col(c), types[c]) if c in types else null_col
            for c in columns
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``. Missing columns are added as nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_cols
    }
    return df.withColumns(missing_cols).to(schema)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls and widening conflicting types to a common type."""
    types_by_column: dict[str, set[DataType]] = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            if field.dataType != NullType():
                types_by_column[field.name].add(field.dataType)
    casts = {
        name: _resolve_common_type(types)
        for name, types in types_by_column.items()
        if len(types) > 1
    }
    widened_dfs = [
        df.withColumns(
            {c: quoted_col(c).cast(casts[c]) for c in df.columns if c in casts}
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        widened_dfs,
    )


def read_with_schema_drift(
    spark: SparkSession, paths: Sequence[str], numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet files or directories as a single DataFrame, using each file's own schema.

    ``numeric_cols`` are cast to double before the union, so they are never widened to string.
    """
    return _read_path_groups(spark, [[path] for path in paths], numeric_cols)


def read_files_with_schema_drift(
    spark: SparkSession, files: Sequence[str]
) -> DataFrame:
    """Like :func:`read_with_schema_drift`, but for an arbitrarily long list of individual files."""
    return _read_path_groups(spark, [list(files)], ())


def _resolve_common_type(types: set[DataType]) -> DataType:
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    return (
        DoubleType()
        if all(isinstance(data_type, NumericType) for data_type in types)
        else StringType()
    )


def _read_path_groups(
    spark: SparkSession, path_groups: Sequence[list[str]], numeric_cols: Sequence[str]
) -> DataFrame:
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
    for groups in run_concurrently(
        spark, [partial(_group_paths_by_schema, spark, paths) for paths in path_groups]
    ):
        for schema, schema_paths in groups:
            paths_by_schema[schema] += schema_paths
    dfs = [
        spark.read.schema(schema).parquet(*schema_paths)
        for schema, schema_paths in paths_by_schema.items()
    ]
    return union_by_name([cast_to_double(df, numeric_cols) for df in dfs])


def _group_paths_by_schema(
    spark: SparkSession, paths: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Split ``paths`` into groups with mergeable schemas. On a merge conflict, executors re-read each file's footer."""
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*paths).schema, paths)]
    except (Py4JJavaError, PySparkException) as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise

    def read_schema_key(path: str) -> str:
        filesystem, file_path = fs.FileSystem.from_uri(quote(path, safe="/:@"))
        return repr(
            [
                (field.name, field.type)
                for field in pq.read_schema(file_path, filesystem=filesystem)
            ]
        )

    schema_udf = F.pandas_udf(lambda files: files.map(read_schema_key), "string")
    groups = (
        list_files(spark, paths)
        .groupBy(schema_udf("path"))
        .agg(F.sort_array(F.collect_list("path")))
        .collect()
    )
    return [
        (spark.read.parquet(files[0]).schema, files)
        for files in sorted(files for _, files in groups)
    ]
