"""Diagnostics for missing area temperatures. If one city has no reading, all zones in its area lack that hour's value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.sources.city_list import with_area_shares


def summarize_weather_gaps(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """For each listed city, count the hours in which its area has readings but the city has none.

    ``sole_cause_hours`` counts the hours in which it is the only city missing. ``misspelled_readings`` counts readings
    under an unlisted name that differs from the city's only in case or surrounding spaces, which a rename would recover.
    ``readings`` must have one row per city and hour. Missing readings are counted by subtraction, never materialized.
    """
    matched_readings = readings.join(
        with_area_shares(cities).select("city", "area_id", "area_cities"), "city"
    )
    is_missing_one_city = F.count("*") == F.max("area_cities") - 1
    area_hours = matched_readings.groupBy("area_id", "hour_utc").agg(
        is_missing_one_city.alias("_lacks_one")
    )

    def count_hours(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count("*").alias(output_col),
            F.count_if("_lacks_one").alias(f"{output_col}_lacking_one"),
        )

    normalized_city = F.lower(F.trim("city")).alias("_spelling")
    unmatched_counts = (
        readings.groupBy("city").count().join(cities, "city", "left_anti")
    )
    return (
        cities.select("city", "area_id", normalized_city)
        .join(count_hours(area_hours, "area_id", "area_hours"), "area_id", "left")
        .join(
            count_hours(
                matched_readings.join(area_hours, ["area_id", "hour_utc"]),
                "city",
                "own_hours",
            ),
            "city",
            "left",
        )
        .join(
            unmatched_counts.groupBy(normalized_city).agg(
                F.sum("count").alias("misspelled_readings")
            ),
            "_spelling",
            "left",
        )
        .fillna(0)
        .select(
            "city",
            "area_id",
            "area_hours",
            (F.col("area_hours") - F.col("own_hours")).alias("missing_hours"),
            (F.col("area_hours_lacking_one") - F.col("own_hours_lacking_one")).alias(
                "sole_cause_hours"
            ),
            "misspelled_readings",
        )
    )
