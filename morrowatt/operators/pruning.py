"""Literal bounds for predicate pushdown, which let a scan skip most of a long history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_timestamp_literal(df: DataFrame, time_col: str) -> Column:
    """Eagerly compute the minimum of a timestamp column and return it as a literal, or null if ``df`` is empty.

    Unlike a subquery or a join, a literal is pushed down to the Parquet reader, which skips files that end before it.
    """
    min_micros = df.agg(F.unix_micros(F.min(time_col))).first()[0]
    return F.timestamp_micros(F.lit(min_micros).cast("long"))
