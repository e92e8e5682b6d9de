"""Task-level routines for training the shared model: feature binning, histogram building and residual updates.

A *block* is a pair of arrays. ``words`` holds each row's bin indices, bit-packed with several features per word so that
one histogram pass covers them all. ``moments`` holds each row's weight as the real part and its weighted residual as
the imaginary part, so that one addition accumulates both. A *layout* has one row per feature: its word index, bit
shift and bit width.

Trees use the format of :mod:`morrowatt.models.zone_trees`, with each threshold replaced by a *cut*: the index of the
last bin that goes left.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np

from morrowatt.models.zone_trees import compute_node_indices

Block = tuple[np.ndarray, np.ndarray]
Split = tuple[np.ndarray, np.ndarray]
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]

# The histograms for one word must fit in the CPU cache.
WORD_BITS = 12
# The histograms for all words do not fit, so process this many blocks per word before moving to the next word.
BLOCKS_PER_PASS = 16
# Gains within this relative tolerance are ties, so that floating-point summation order does not affect the split.
TIE_TOLERANCE = 1e-9
# A task allocates a few thousand objects. Only imported libraries push the count above this threshold.
GC_FREEZE_THRESHOLD = 20_000


def freeze_library_objects() -> None:
    """Exclude this process's long-lived library objects from garbage collection.

    Workers run a collection after every task, and traversing these objects takes longer than building histograms for a
    million rows.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def compute_bin_edges(values: np.ndarray, weight: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent values that split a feature into at most ``bins`` bins of similar weight."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cum_weight = np.bincount(inverse, weight).cumsum().tolist()
    edge_indices = []
    for index in range(len(midpoints)):
        target_weight = (len(edge_indices) + 1) * cum_weight[-1] / bins
        if len(edge_indices) < bins - 1 and abs(
            cum_weight[index] - target_weight
        ) < abs(cum_weight[index + 1] - target_weight):
            edge_indices.append(index)
    return midpoints[edge_indices]


def compute_bit_layout(edges: Sequence[np.ndarray]) -> np.ndarray:
    """Assign features to words by bit width, using first-fit decreasing bin packing."""
    bits = np.array([len(feature_edges).bit_length() for feature_edges in edges])
    word_indices, used_bits, end_bits = np.zeros((3, len(edges)), dtype=int)
    for feature in np.argsort(-bits, kind="stable"):
        word = word_indices[feature] = np.argmax(
            (used_bits == 0) | (used_bits + bits[feature] <= WORD_BITS)
        )
        used_bits[word] = end_bits[feature] = used_bits[word] + bits[feature]
    return np.column_stack([word_indices, used_bits[word_indices] - end_bits, bits])


def pack_bins(
    columns: Sequence[np.ndarray], edges: Sequence[np.ndarray], layout: np.ndarray
) -> np.ndarray:
    """Bin each feature column and bit-pack the bin indices into words."""
    words = np.zeros((layout[:, 0].max() + 1, len(columns[0])), dtype=np.uint16)
    for column, feature_edges, (word, shift, _) in zip(columns, edges, layout.tolist()):
        words[word] |= np.searchsorted(feature_edges, column).astype(np.uint16) << shift
    return words


def tally(
    blocks: Iterable[Block],
    layout: np.ndarray,
    features: np.ndarray,
    cuts: np.ndarray,
    take_left: np.ndarray,
) -> np.ndarray:
    """Build histograms of row count, weight and weighted residual by node, feature and bin.

    ``features`` and ``cuts`` describe the levels grown so far. For each node on the last level, only the child selected
    by ``take_left`` is included, or both children if ``take_left`` is empty. With no levels, the root is used.
    """
    num_nodes = len(take_left) or len(features) + 1
    widths = np.bincount(layout[:, 0], layout[:, 2]).astype(int).tolist()
    counts, sums = (
        [np.zeros(num_nodes << width, dtype=dtype) for width in widths]
        for dtype in (np.int64, complex)
    )
    filtered_blocks = (
        _select_histogram_rows(block, layout, features, cuts, take_left)
        for block in blocks
    )
    while batch := list(islice(filtered_blocks, BLOCKS_PER_PASS)):
        for word, (width, count, total) in enumerate(zip(widths, counts, sums)):
            index_dtype = np.promote_types(
                np.uint16, np.min_scalar_type(max(len(count) - 1, 1 << width))
            )
            for words, moments, parent in batch:
                slots = (
                    np.multiply(parent, 1 << width, dtype=index_dtype) | words[word]
                ).astype(np.intp)
                # np.bincount is faster unless the array it allocates is longer than the block.
                if len(slots) > len(count):
                    count += np.bincount(slots, minlength=len(count))
                else:
                    np.add.at(count, slots, 1)
                np.add.at(total, slots, moments)

    histograms = np.zeros((3, num_nodes, len(layout), 1 << layout[:, 2].max()))
    for feature in np.argsort(-layout[:, 1]):
        word = layout[feature, 0]
        num_bins = 1 << layout[feature, 2]
        count = counts[word].reshape(num_nodes, num_bins, -1)
        total = sums[word].reshape(num_nodes, num_bins, -1)
        feature_sums = total.sum(axis=2)
        histograms[:, :, feature, :num_bins] = (
            count.sum(axis=2),
            feature_sums.real,
            feature_sums.imag,
        )
        counts[word], sums[word] = count.sum(axis=1), total.sum(axis=1)
    return histograms


def grow_tree(
    build_histograms: Callable[..., np.ndarray],
    step: float,
    depth: int,
    min_leaf_rows: int,
) -> Tree:
    """Fit a tree to the residuals, scaling its leaves by ``step``, with one :func:`tally` over all rows per level.

    Uses histogram subtraction: only the smaller child's histogram is built, and its sibling's is derived from the
    parent's.
    """
    return grow_tree_speculatively(build_histograms, step, depth, min_leaf_rows)[0]


def grow_tree_speculatively(
    build_histograms: Callable[..., np.ndarray],
    step: float,
    depth: int,
    min_leaf_rows: int,
    guess: Split | None = None,
) -> tuple[Tree, Split]:
    """Return the same tree as :func:`grow_tree`, plus a guess for the next tree's root split.

    Given a ``guess``, the root histogram is built as the sum of that split's two child histograms. If the guess turns
    out to be the best split, the second level reuses them and saves a pass. A wrong guess is discarded, so the tree is
    the same either way.
    """
    features = np.zeros(0, dtype=int)
    cuts = np.zeros(0, dtype=int)
    take_left = np.zeros(0, dtype=bool)
    initial_histograms = build_histograms(*(guess or (features, cuts)), take_left)
    histograms = initial_histograms.sum(axis=1, keepdims=True)
    for level in range(depth):
        if np.array_equal(guess, (features, cuts)):
            histograms = initial_histograms
        elif level:
            smaller_children = build_histograms(features, cuts, take_left)
            children = np.stack(
                [histograms - smaller_children, smaller_children], axis=2
            )
            children[:, take_left] = children[:, take_left, ::-1]
            histograms = (children * (children[0] > 0)).reshape(
                3, -1, *smaller_children.shape[2:]
            )
        feature, cut, left, right = _find_best_splits(histograms, min_leaf_rows)
        features = np.append(features, feature)
        cuts = np.append(cuts, cut)
        take_left = left[0] < right[0]
    _, leaf_weights, residual_sums = np.stack([left, right], axis=2).reshape(3, -1)
    leaves = step * np.divide(
        residual_sums,
        leaf_weights,
        out=np.zeros_like(residual_sums),
        where=leaf_weights > 0,
    )
    next_root_histograms = _estimate_next_root_histograms(
        histograms, feature, cut, leaf_weights.reshape(-1, 2), leaves.reshape(-1, 2)
    )
    return (features, cuts, leaves), _find_best_splits(
        next_root_histograms, min_leaf_rows
    )[:2]


def corrected(block: Block, layout: np.ndarray, trees: Iterable[Tree]) -> Block:
    """Return the block with the predictions of ``trees`` subtracted from its residuals."""
    words, moments = block[0], block[1].copy()
    for features, cuts, leaves in trees:
        leaf_indices = compute_node_indices(
            _goes_right(words, layout, features, cuts), len(moments)
        )
        moments.imag -= moments.real * leaves.take(leaf_indices)
    return words, moments


def _select_histogram_rows(
    block: Block,
    layout: np.ndarray,
    features: np.ndarray,
    cuts: np.ndarray,
    take_left: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, moments and parent node indices of the rows in the children selected by ``take_left``."""
    # An unpickled array has its own dtype instance, which makes ``np.add.at`` take a 25x slower code path.
    words, moments = block[0], block[1].view(complex)
    if not len(features):
        return words, moments, np.zeros(1, dtype=np.uint8)
    goes_right = _goes_right(words, layout, features, cuts)
    if not len(take_left):
        return words, moments, compute_node_indices(goes_right, len(moments))
    goes_right[-len(take_left) :][take_left] ^= 255
    child_indices = compute_node_indices(goes_right, len(moments))
    selected_rows = np.flatnonzero((child_indices & 1).astype(bool))
    return (
        words.take(selected_rows, 1),
        moments.take(selected_rows),
        child_indices.take(selected_rows) >> 1,
    )


def _goes_right(
    words: np.ndarray, layout: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    bins = {}
    for feature in set(features.tolist()):
        word, shift, bits = layout[feature].tolist()
        bins[feature] = (words[word] >> shift).astype(
            np.min_scalar_type(2**bits - 1)
        ) & (2**bits - 1)
    return np.array(
        [
            np.packbits(bins[feature] > cut)
            for feature, cut in zip(features.tolist(), cuts.tolist())
        ]
    )


def _estimate_next_root_histograms(
    histograms: np.ndarray,
    feature: np.ndarray,
    cut: np.ndarray,
    leaf_weights: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Estimate the root histograms after subtracting each last-level node's two ``leaves`` from the residuals.

    Only the bins of a node's split ``feature`` identify which leaf a row falls in. For all other features, the weighted
    mean of the two leaf values is used.
    """
    mean_prediction = (leaf_weights * leaves).sum(axis=1) / np.maximum(
        leaf_weights.sum(axis=1), np.finfo(float).tiny
    )
    bin_predictions = np.broadcast_to(
        mean_prediction[:, None, None], histograms.shape[1:]
    ).copy()
    bin_predictions[np.arange(len(cut)), feature] = np.where(
        np.arange(bin_predictions.shape[2]) <= cut[:, None], *leaves.T[:, :, None]
    )
    root = histograms.sum(axis=1, keepdims=True)
    root[2] -= (histograms[1] * bin_predictions).sum(axis=0)
    return root


def _find_best_splits(
    histograms: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best feature and cut, with left and right child totals. With no gain, all rows go left.

    Several cuts may split the training rows identically but unseen rows differently. Ties are broken by maximizing the
    margin from the training rows: the chosen cut is the middle of the widest run of empty bins.
    """
    _, num_nodes, _, num_bins = histograms.shape
    left = histograms.cumsum(axis=3)
    left, right = left.reshape(3, num_nodes, -1), (left[..., -1:] - left).reshape(
        3, num_nodes, -1
    )
    is_valid = (np.minimum(left[0], right[0]) >= min_leaf_rows) & (
        np.minimum(left[1], right[1]) > 0
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[2] / left[1] - right[2] / right[1]) ** 2 * left[1] * right[1]
    gain = np.where(is_valid, gain, 0)
    best_gain = gain.max(axis=1)
    is_best = (gain >= best_gain[:, None] * (1 - TIE_TOLERANCE)).reshape(
        num_nodes, -1, num_bins
    )
    feature = is_best.sum(axis=2).argmax(axis=1)
    cum_ties = is_best[np.arange(num_nodes), feature].cumsum(axis=1)
    flat_index = np.where(
        best_gain > 0,
        feature * num_bins + np.argmax(2 * cum_ties >= cum_ties[:, -1:], axis=1),
        num_bins - 1,
    )
    return (
        flat_index // num_bins,
        flat_index % num_bins,
        left[:, np.arange(num_nodes), flat_index],
        right[:, np.arange(num_nodes), flat_index],
    )
