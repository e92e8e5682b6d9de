"""JSON reports: a directory of JSON Lines files with one document per row, written by the executors."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.functions import ColumnOrName
from morrowatt.sources.storage import Storage

logger = logging.getLogger(__name__)

MANIFEST_FILENAME = "_report.json"


def collect_sorted_structs(*fields: ColumnOrName) -> Column:
    """Aggregate a group's rows into an array of structs, sorted by their fields from left to right."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def write_report(df: DataFrame, report_dir: str, **labels: str) -> DataFrame:
    """Overwrite the report in ``report_dir`` and read it back. Missing values are written as explicit nulls.

    The manifest, with the schema and any ``labels``, is written last and marks the report as complete. Raises
    ``FileExistsError`` if the directory contains anything but a previous report, so a mistyped path cannot lose data.
    """
    spark = df.sparkSession
    storage = Storage(spark, report_dir)
    if storage.count(report_dir) > storage.count(report_dir, "part-*.json"):
        raise FileExistsError(f"{report_dir} holds something other than a report")
    df.write.mode("overwrite").options(ignoreNullFields=False, timeZone="UTC").json(
        report_dir
    )
    manifest = {"labels": labels, "schema": df.schema.jsonValue()}
    storage.write_note(f"{report_dir}/{MANIFEST_FILENAME}", manifest)
    return spark.read.schema(df.schema).json(report_dir)


def read_report(
    spark: SparkSession, report_dir: str, **labels: str
) -> DataFrame | None:
    """Read the report in ``report_dir``, or return ``None`` if it is missing, incomplete or lacks the given labels."""
    manifest = Storage(spark, report_dir).read_note(f"{report_dir}/{MANIFEST_FILENAME}")
    if not manifest or not labels.items() <= manifest["labels"].items():
        return None
    return spark.read.schema(StructType.fromJson(manifest["schema"])).json(report_dir)


def report_findings(findings_df: DataFrame, report_dir: str, description: str) -> int:
    """Write non-fatal findings to a report, log a warning if there are any, and return their count."""
    count = write_report(findings_df, report_dir).count()
    if count:
        logger.warning("%s: %d, listed in %s", description, count, report_dir)
    return count
