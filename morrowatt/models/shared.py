"""Distributed training and inference for a single model shared by all zones."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.features.training import TrainingSet, recency_weight
from morrowatt.models.boosting import fit_boosted_trees, count_concurrent_fits
from morrowatt.models.spec import ModelSpec
from morrowatt.models.zone_trees import (
    predict_with_swapped_features,
    apply_trees,
    iter_tree_outputs,
)
from morrowatt.runtime import run_concurrently
from morrowatt.warehouse.marts import ZONE_HOUR_KEYS


def target(spec: ModelSpec) -> Column:
    """Return the training target column for ``spec``."""
    return F.col("label" if spec.relative_target else "consumption_mw")


def sample_weight(spec: ModelSpec, latest_hour: datetime | Column) -> Column:
    """Return each row's sample weight for a training set that ends at ``latest_hour``."""
    half_life = spec.recency_half_life_years
    return F.lit(1.0) if half_life is None else recency_weight(latest_hour, half_life)


def to_megawatts(prediction_col: str, spec: ModelSpec) -> Column:
    """Convert a predicted :func:`target` to demand in megawatts."""
    return (
        F.col(prediction_col) * F.col("level_7d")
        if spec.relative_target
        else F.col(prediction_col)
    )


def with_scoring_columns(df: DataFrame) -> DataFrame:
    """Add the actual demand and the naive forecast to feature rows, under the column names that scoring expects."""
    return df.withColumns(
        {"actual_mw": F.col("consumption_mw"), "naive_mw": F.col("lag_168h")}
    )


@dataclass(frozen=True)
class SharedModel:
    """A fitted model. If the training set was empty, it has no trees and predicts null.

    ``trees`` holds the split features, split thresholds and leaf values, each with one row per tree.
    """

    spec: ModelSpec
    trees: tuple[np.ndarray, np.ndarray, np.ndarray] | None
    data_until: datetime | None

    @classmethod
    def fit(
        cls, training_set: TrainingSet, spec: ModelSpec, concurrent_fits: int = 1
    ) -> SharedModel:
        """Fit on all rows of ``training_set``. ``concurrent_fits`` is the number of fits sharing the cores."""
        if not training_set.size:
            return cls(spec, None, None)
        (model,) = cls.growing(training_set, spec, spec.rounds, concurrent_fits)
        return model

    @classmethod
    def growing(
        cls,
        training_set: TrainingSet,
        spec: ModelSpec,
        rounds_per_stage: int,
        concurrent_fits: int = 1,
    ) -> Iterator[SharedModel]:
        """Fit on a non-empty ``training_set``, yielding the model every ``rounds_per_stage`` rounds and at the end."""
        examples = training_set.rows.select(
            *spec.features,
            target(spec).alias("_target"),
            sample_weight(spec, training_set.newest).alias("_weight"),
            F.xxhash64(F.lit(spec.seed), *ZONE_HOUR_KEYS).alias("_draw"),
        )
        trees = []
        with closing(
            fit_boosted_trees(examples, training_set.size, spec, concurrent_fits)
        ) as tree_iter:
            while new_trees := list(islice(tree_iter, rounds_per_stage)):
                trees += new_trees
                yield cls(spec, tuple(map(np.array, zip(*trees))), training_set.newest)

    @property
    def version(self) -> str:
        """The version string, made up of the last UTC date in the training data and the spec signature."""
        return f"{self.data_until:%Y%m%d}-{self.spec.signature}"

    def predict(self, df: DataFrame, output_col: str = "forecast_mw") -> DataFrame:
        """Add the demand forecast as ``output_col``. Rows must have all model features."""
        if self.trees is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        trees = self.trees

        @F.pandas_udf("double")
        def predict_udf(*features: pd.Series) -> pd.Series:
            return pd.Series(
                apply_trees(
                    np.array([feature.to_numpy(float) for feature in features]).T,
                    *trees,
                )
            )

        predictions = df.withColumn("prediction", predict_udf(*self.spec.features))
        return predictions.withColumn(
            output_col, to_megawatts("prediction", self.spec)
        ).drop("prediction")

    def predict_swapped(
        self, df: DataFrame, donor_col: str, output_col: str = "forecast_mw"
    ) -> DataFrame:
        """Explode each row by ``feature`` and predict with that feature's value taken from the ``donor_col`` struct."""
        trees = self.trees
        feature_names = list(self.spec.features)
        if trees is None:
            return self.predict(
                df.withColumn("feature", F.explode(F.lit(feature_names))), output_col
            )

        @F.pandas_udf("array<double>")
        def predict_swapped_udf(*features: pd.Series) -> pd.Series:
            inputs, donor_inputs = np.hsplit(
                np.array([feature.to_numpy(float) for feature in features]).T, 2
            )
            return pd.Series(
                list(
                    np.ascontiguousarray(
                        predict_with_swapped_features(inputs, donor_inputs, *trees)
                    )
                )
            )

        swapped_predictions = predict_swapped_udf(
            *feature_names, *[F.col(donor_col)[name] for name in feature_names]
        )
        exploded = df.select(
            "*", F.posexplode(swapped_predictions).alias("feature", "prediction")
        )
        output_columns = {
            "feature": F.lit(feature_names)[F.col("feature")],
            output_col: to_megawatts("prediction", self.spec),
        }
        return exploded.withColumns(output_columns).drop("prediction")

    def rmse_by_round(self, df: DataFrame) -> list[float]:
        """Compute the unweighted RMSE of the predicted target after each boosting round, in one pass over ``df``."""
        trees = self.trees
        features = list(self.spec.features)

        def sum_squared_errors(
            batches: Iterable[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                actual, tree_outputs = batch["_target"].to_numpy(), iter_tree_outputs(
                    batch[features].to_numpy(float), *trees
                )
                sse_by_round = [
                    np.square(predicted - actual).sum()
                    for predicted in accumulate(tree_outputs)
                ]
                yield pd.DataFrame(
                    {
                        "tree": range(len(sse_by_round)),
                        "squares": sse_by_round,
                        "size": len(batch),
                    }
                )

        examples = df.select(*features, target(self.spec).alias("_target"))
        errors_by_tree = examples.mapInPandas(
            sum_squared_errors, "tree long, squares double, size long"
        ).groupBy("tree")
        return [
            math.sqrt(mse)
            for _, mse in sorted(
                errors_by_tree.agg(F.sum("squares") / F.sum("size")).collect()
            )
        ]


def fit_all(
    spark: SparkSession, fits: Sequence[tuple[TrainingSet, ModelSpec]]
) -> list[SharedModel]:
    """Fit several models concurrently. Each fit caches its training data, so cache capacity limits the concurrency."""
    concurrent_fits = count_concurrent_fits(
        spark, [training_set.size for training_set, _ in fits if training_set.size]
    )
    return run_concurrently(
        spark,
        [
            partial(SharedModel.fit, training_set, spec, concurrent_fits)
            for training_set, spec in fits
        ],
        concurrent_fits,
    )
