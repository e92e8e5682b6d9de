"""The manually maintained CSV of cities and weights used to compute each area's temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morrowatt.operators.assertions import null_rows, repeated_values
from morrowatt.sources import schemas

# RFC 4180 with a header, which must match the schema. Leading and trailing whitespace is preserved. Only empty
# fields are null: nullValue is the NUL character, so no hand-entered text is parsed as a missing value.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\0",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class InvalidCityList(ValueError):
    """Raised when the city list contains a null or duplicate city name."""


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the city list and validate that city names are non-null and unique."""
    cities_df = (
        spark.read.schema(schemas.CITIES_SCHEMA).options(**CSV_OPTIONS).csv(path)
    )
    invalid_df = (
        repeated_values(cities_df, "city")
        .select("city")
        .union(null_rows(cities_df, "city").select("city"))
    )
    if invalid_row := invalid_df.first():
        reason = (
            "a city has no name"
            if invalid_row.city is None
            else f"{invalid_row.city!r} is listed more than once"
        )
        raise InvalidCityList(f"{path}: {reason}")
    return cities_df


def with_area_shares(cities_df: DataFrame) -> DataFrame:
    """Add ``area_cities`` (city count per area) and ``weight_share`` (the city's fraction of its area's weight)."""
    # Use a window: joining to the totals would inflate the planner's size estimate for the city list, causing it to
    # broadcast the readings in downstream joins instead.
    window = Window.partitionBy("area_id")
    share = F.try_divide("weight", F.sum("weight").over(window))
    return cities_df.dropna(subset="area_id").withColumns(
        {"area_cities": F.count("*").over(window), "weight_share": share}
    )
