"""Test the per-zone gradient-boosted tree models."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from morrowatt.functions.metrics import mape
from morrowatt.models.zone_trees import apply_trees, fit_trees, iter_tree_outputs
from tests.builders import rows


def test_fit_trees_matches_mllib_gbt_predictions(spark):
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, 8, (900, 3)).astype(float)
    weight = rng.uniform(0.5, 1, 900)
    target = (
        np.sin(inputs[:, 0])
        + inputs[:, 1] * (inputs[:, 2] > 3)
        + rng.normal(0, 0.1, 900)
    )
    trees = fit_trees(
        inputs, target, weight, rounds=4, rate=0.05, depth=4, min_leaf_rows=40, bins=64
    )

    examples = [
        (Vectors.dense(row), float(label), float(w))
        for row, label, w in zip(inputs, target, weight)
    ]
    regressor = GBTRegressor(
        maxIter=4, stepSize=0.05, maxDepth=4, minInstancesPerNode=40, weightCol="weight"
    )
    mllib_model = regressor.fit(
        spark.createDataFrame(examples, ["features", "label", "weight"]).coalesce(1)
    )
    assert list(apply_trees(inputs, *trees)[:100]) == pytest.approx(
        [mllib_model.predict(row) for row, *_ in examples[:100]]
    )


@pytest.mark.parametrize("depth", [1, 6, 9])
def test_tree_outputs_match_root_to_leaf_traversal(depth):
    rng = np.random.default_rng(0)
    num_internal_nodes = 2**depth - 1
    inputs = rng.integers(0, 4, (101, 3)).astype(float)
    leaves = rng.normal(size=(2, num_internal_nodes + 1))
    features = rng.integers(0, 3, (2, num_internal_nodes))
    thresholds = rng.choice([0, 1, 2, np.inf], (2, num_internal_nodes))

    def traverse_tree(tree, row, node=0):
        while node < num_internal_nodes:
            node = (
                2 * node + 1 + int(row[features[tree, node]] > thresholds[tree, node])
            )
        return leaves[tree, node - num_internal_nodes]

    expected = [[traverse_tree(tree, row) for row in inputs] for tree in range(2)]
    assert [
        list(output)
        for output in iter_tree_outputs(inputs, features, thresholds, leaves)
    ] == expected


def test_predicts_weighted_mean_when_too_few_rows_to_split():
    inputs = np.array([[1.0], [2.0]])
    target = np.array([1.0, 5.0])
    weight = np.array([3.0, 1.0])
    trees = fit_trees(
        inputs, target, weight, rounds=3, rate=0.1, depth=6, min_leaf_rows=40, bins=8
    )
    assert list(apply_trees(inputs * 100, *trees)) == pytest.approx([2.0, 2.0])
