"""NumPy implementation of gradient-boosted trees for a single zone, designed to run inside a Spark task.

MLlib runs a series of Spark jobs for each model, which does not scale to thousands of per-zone models. This module
follows MLlib's conventions so that a :class:`~morrowatt.models.spec.ModelSpec` means the same for both: the first tree
fits the target itself, and each later tree adds ``rate`` times the gradient of the squared error.

Trees are complete binary trees stored in level order. Node ``i`` has the children ``2i + 1`` and ``2i + 2``, and a node
that does not split has an infinite threshold, which sends every row left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def fit_trees(
    inputs: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    *,
    rounds: int,
    rate: float,
    depth: int,
    min_leaf_rows: int,
    bins: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit boosted trees and return their split features, split thresholds and leaf values, each with one row per tree."""
    bin_edges = np.quantile(
        inputs, np.arange(1, bins + 1) / bins, axis=0, method="lower"
    ).T
    bin_ids = np.column_stack(
        [
            np.searchsorted(bin_edges[f], column) + f * bins
            for f, column in enumerate(inputs.T)
        ]
    )
    features = np.zeros((rounds, 2**depth - 1), dtype=np.int32)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((rounds, 2**depth))
    residual, row_indices = target.astype(float), np.arange(len(target))
    # Drop empty bins, since they would only duplicate the previous bin's split.
    used_bins, bin_ids = np.unique(bin_ids, return_inverse=True)
    bin_ids = bin_ids.reshape(inputs.shape)
    bin_features = used_bins // bins
    bin_thresholds = bin_edges.ravel()[used_bins]
    feature_ends = np.searchsorted(
        bin_features, np.arange(inputs.shape[1]), side="right"
    )
    for tree in range(rounds):
        node = np.zeros(len(target), dtype=np.int64)
        moments = np.repeat(weight + 1j * (weight * residual), inputs.shape[1])
        for level in range(depth):
            level_start = 2**level - 1
            split_nodes, split_bins = _find_best_splits(
                bin_ids, feature_ends, node - level_start, moments, min_leaf_rows
            )
            (
                features[tree, level_start + split_nodes],
                thresholds[tree, level_start + split_nodes],
            ) = (bin_features[split_bins], bin_thresholds[split_bins])
            node = (
                2 * node
                + 1
                + (
                    inputs[row_indices, features[tree].take(node)]
                    > thresholds[tree].take(node)
                )
            )
        leaf = node - features.shape[1]
        residual_sum, weight_sum = (
            np.bincount(leaf, values, 2**depth)
            for values in (weight * residual, weight)
        )
        leaves[tree] = (2 * rate if tree else 1.0) * np.divide(
            residual_sum,
            weight_sum,
            out=np.zeros_like(residual_sum),
            where=weight_sum > 0,
        )
        residual -= leaves[tree, leaf]
    return features, thresholds, leaves


def apply_trees(
    inputs: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Predict the target for each row of ``inputs``."""
    return sum(
        iter_tree_outputs(inputs, features, thresholds, leaves), np.zeros(len(inputs))
    )


def iter_tree_outputs(
    inputs: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the predictions. Splits shared by several trees are evaluated only once."""
    splits, split_indices_by_tree = _distinct_splits(features, thresholds)
    goes_right = _evaluate_splits(inputs, splits)
    for split_indices, leaf_values in zip(split_indices_by_tree, leaves):
        yield leaf_values.take(
            compute_node_indices(goes_right[split_indices], len(inputs))
        )


def predict_with_swapped_features(
    inputs: np.ndarray,
    donor_inputs: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """For each row and feature, predict the target with only that feature replaced by the donor row's value.

    Each split is evaluated once on ``inputs`` and once on ``donor_inputs``, and every variant reuses one of the results.
    """
    splits, split_indices_by_tree = _distinct_splits(features, thresholds)
    input_goes_right = _evaluate_splits(inputs, splits)
    donor_goes_right = _evaluate_splits(donor_inputs, splits)
    goes_right = np.repeat(input_goes_right[:, None], inputs.shape[1], axis=1)
    goes_right[np.arange(len(splits)), [feature for feature, _ in splits]] = (
        donor_goes_right
    )
    predictions = np.zeros(8 * goes_right[0].size)
    for split_indices, leaf_values in zip(split_indices_by_tree, leaves):
        predictions += leaf_values.take(
            compute_node_indices(
                goes_right[split_indices].reshape(len(split_indices), -1),
                len(predictions),
            )
        )
    return predictions.reshape(inputs.shape[1], -1).T[: len(inputs)]


def compute_node_indices(goes_right: np.ndarray, num_rows: int) -> np.ndarray:
    """Return each row's node index within the level below the given nodes, from one packed bit per node and row."""
    node_indices = np.zeros(num_rows, dtype=np.min_scalar_type(len(goes_right)))
    node_masks = np.full(
        (2 * len(goes_right) + 1, goes_right.shape[1]), 255, dtype=np.uint8
    )
    for level in range(len(goes_right).bit_length()):
        start, end = 2**level - 1, 2 ** (level + 1) - 1
        right_masks = np.bitwise_and(
            node_masks[start:end],
            goes_right[start:end],
            out=node_masks[end + 1 : 2 * end + 1 : 2],
        )
        np.bitwise_xor(
            node_masks[start:end], right_masks, out=node_masks[end : 2 * end : 2]
        )
        node_indices += node_indices + np.unpackbits(
            np.bitwise_or.reduce(right_masks), count=num_rows
        )
    return node_indices


def _distinct_splits(
    features: np.ndarray, thresholds: np.ndarray
) -> tuple[list[tuple[int, float]], list[list[int]]]:
    """Return the distinct (feature, threshold) pairs across all trees, and each tree's indices into that list."""
    trees = [
        list(zip(tree_features.tolist(), tree_thresholds.tolist()))
        for tree_features, tree_thresholds in zip(features, thresholds)
    ]
    index_by_split = {split: index for index, split in enumerate(set().union(*trees))}
    return list(index_by_split), [
        [index_by_split[split] for split in splits] for splits in trees
    ]


def _evaluate_splits(inputs: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    columns = np.ascontiguousarray(inputs.T)
    return np.array(
        [np.packbits(columns[feature] > threshold) for feature, threshold in splits]
    )


def _find_best_splits(
    bin_ids: np.ndarray,
    feature_ends: np.ndarray,
    node: np.ndarray,
    moments: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the splittable nodes of a level and, for each, the bin after which a split reduces the squared error most.

    Bins are numbered across all features, and ``feature_ends`` holds the end offset of each feature's bins. For each
    entry of ``bin_ids``, ``moments`` has the row's weight as its real part and the weighted residual as its imaginary part.
    """
    has_enough_rows = np.bincount(node) >= 2 * min_leaf_rows
    candidate_nodes = np.flatnonzero(has_enough_rows)
    total_bins = feature_ends[-1]
    bins_per_feature = np.diff(feature_ends, prepend=0)
    node_offsets = (
        np.where(has_enough_rows, has_enough_rows.cumsum() - 1, len(candidate_nodes))
        * total_bins
    )
    histogram_indices = (bin_ids + node_offsets.take(node)[:, None]).ravel()

    def compute_split_sums(values: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        left = np.zeros(
            (len(candidate_nodes) + 1, total_bins), dtype=np.result_type(values)
        )
        np.add.at(left.reshape(-1), histogram_indices, values)
        for start, end in zip(
            (feature_ends - bins_per_feature).tolist(), feature_ends.tolist()
        ):
            np.add.accumulate(left[:, start:end], axis=1, out=left[:, start:end])
        return (
            left[:-1],
            np.repeat(left[:-1, feature_ends - 1], bins_per_feature, axis=1)
            - left[:-1],
        )

    counts, (left, right) = compute_split_sums(1), compute_split_sums(moments)
    is_valid_split = (np.minimum(*counts) >= min_leaf_rows) & (
        np.minimum(left.real, right.real) > 0
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(
            is_valid_split, left.imag**2 / left.real + right.imag**2 / right.real, -1.0
        )
    has_valid_split = score.max(axis=1) >= 0
    return candidate_nodes[has_valid_split], score.argmax(axis=1)[has_valid_split]
