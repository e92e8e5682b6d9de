"""Training data selection, time-based train/holdout splitting and sample weights."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.features.calendar import DAYS_PER_YEAR
from morrowatt.features.table import MODEL_INPUTS, build_features
from morrowatt.functions.clock import hours_between, start_of_day, utc_date
from morrowatt.runtime import materialize
from morrowatt.warehouse.marts import Marts

HOLDOUT_DAYS = 56
RECENCY_HALF_LIFE_YEARS = 2.0
PLAUSIBLE_LABEL_RANGE = (0.0, 3.0)


def select_usable_rows(features: DataFrame) -> DataFrame:
    """Select measured, non-interpolated rows with all model inputs, and add ``label`` (demand divided by its level).

    Normalizing the label lets zones of any size share a model. It also cancels the few percent by which consolidated
    values exceed the real-time values that forecasts are scored against.
    """
    complete_df = features.dropna(subset=["consumption_mw", *MODEL_INPUTS]).filter(
        ~F.col("is_interpolated")
    )
    return complete_df.withColumn("label", F.try_divide("consumption_mw", "level_7d"))


def find_implausible_labels(labeled_df: DataFrame) -> DataFrame:
    """Report zones with out-of-range labels, e.g. from unit or sign errors. These rows are still used for training."""
    outliers_by_zone = labeled_df.filter(
        ~F.col("label").between(*PLAUSIBLE_LABEL_RANGE)
    ).groupBy("zone_id")
    return outliers_by_zone.agg(
        F.count("*").alias("hours"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )


def recency_weight(
    as_of: datetime | Column | None, half_life_years: float = RECENCY_HALF_LIFE_YEARS
) -> Column:
    """Return a sample weight that decays exponentially with the row's age in whole days at ``as_of``.

    Consumption patterns drift over time, so older data gets less weight.
    """
    age_days = F.floor(hours_between("hour_utc", F.lit(as_of).cast("timestamp")) / 24)
    return F.pow(0.5, age_days / (half_life_years * DAYS_PER_YEAR))


class DaySummary(NamedTuple):
    """Row count and latest hour for one UTC day."""

    size: int
    newest: datetime


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows with per-day statistics, so splitting and counting need no additional scan."""

    rows: DataFrame
    days: dict[date, DaySummary]

    @classmethod
    def of(cls, df: DataFrame) -> TrainingSet:
        """Materialize usable rows and compute their per-day statistics."""
        return cls.of_stored(materialize(df, "training"))

    @classmethod
    def of_stored(cls, materialized_df: DataFrame) -> TrainingSet:
        """Compute per-day statistics for usable rows that are read directly from files."""
        daily_stats = (
            materialized_df.groupBy(utc_date("hour_utc"))
            .agg(F.count("*"), F.unix_seconds(F.max("hour_utc")))
            .collect()
        )
        return cls(
            materialized_df,
            {
                day: DaySummary(row_count, datetime.fromtimestamp(max_ts, UTC))
                for day, row_count, max_ts in daily_stats
            },
        )

    @classmethod
    def from_marts(cls, marts: Marts) -> TrainingSet:
        """Build a training set from the usable rows of all zones."""
        return cls.of(select_usable_rows(build_features(marts)))

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(summary.size for summary in self.days.values())

    @property
    def newest(self) -> datetime | None:
        """The latest hour, or ``None`` if the set is empty."""
        return max((summary.newest for summary in self.days.values()), default=None)

    @property
    def holdout_start(self) -> date:
        """The first UTC day of the holdout period, which covers the last eight weeks."""
        return max(self.days, default=date.max) - timedelta(days=HOLDOUT_DAYS)

    def before(self, end: date) -> TrainingSet:
        """Return the rows before the UTC day ``end``."""
        filtered_df = self.rows.filter(F.col("hour_utc") < start_of_day(end))
        return TrainingSet(
            filtered_df,
            {day: summary for day, summary in self.days.items() if day < end},
        )

    def since(self, start: date) -> TrainingSet:
        """Return the rows on or after the UTC day ``start``."""
        filtered_df = self.rows.filter(F.col("hour_utc") >= start_of_day(start))
        return TrainingSet(
            filtered_df,
            {day: summary for day, summary in self.days.items() if day >= start},
        )

    def split(self) -> tuple[TrainingSet, TrainingSet]:
        """Split into a training set for fitting a candidate model and a holdout set for evaluating it."""
        return self.before(self.holdout_start), self.since(self.holdout_start)
