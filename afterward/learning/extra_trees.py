"""Feature importances from extremely randomised trees (Geurts, Ernst and Wehenkel, 2006), which MLlib lacks.

All trees are grown together, level by level, on the full dataset. Each level takes two scans: one finds the range
of each node's candidate features, from which the split thresholds are sampled, and one counts the classes on
either side. Both store a node's rows as a bitset, so they compare and count 64 rows at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from afterward.functions.arrays import to_matrix
from afterward.functions.draws import DEFAULT_SEED
from afterward.learning.classifiers import FOREST_DEPTH, normalize_weights
from afterward.learning.training_set import TrainingSet
from afterward.session import register_module_by_value

register_module_by_value(__name__)

# Above this many nodes per level, traversing the tree for each row is cheaper than keeping a bitset per node.
MAX_NODES_AS_BITS = 256


def extra_trees_importances(
    training: TrainingSet,
    trees: int = 100,
    max_depth: int = FOREST_DEPTH,
    seed: int = DEFAULT_SEED,
) -> np.ndarray:
    """Return each feature's normalised decrease in Gini impurity, averaged over the trees."""
    rng = np.random.default_rng(seed)
    width = len(training.names)
    levels = []
    impurity_decrease = np.zeros((trees, width))
    for depth in range(max_depth):
        # Candidate arrays are indexed by (tree, candidate, node).
        candidates = (
            rng.random((trees, width, 2**depth))
            .argsort(axis=1)[:, : math.isqrt(width)]
            .copy()
        )
        bounds = np.full((2, *candidates.shape), np.inf)
        low, neg_high = training.minimum(
            partial(_update_candidate_ranges, levels, candidates, bounds, width),
            bounds.shape,
        )
        splittable = low < -neg_high
        cuts = np.full(candidates.shape, np.inf)
        cuts[splittable] = rng.uniform(low[splittable], -neg_high[splittable])

        split_counts = training.total(
            partial(_count_split_classes, levels, candidates, cuts, width),
            (*candidates.shape, 2, 2),
        )
        gains = (
            _weighted_gini_impurity(split_counts.sum(axis=-2))
            - _weighted_gini_impurity(split_counts).sum(axis=-1)
        ).clip(min=0)
        best = gains.argmax(axis=1, keepdims=True)
        feature, cut, gain = (
            np.take_along_axis(array, best, axis=1)[:, 0]
            for array in (candidates, cuts, gains)
        )
        np.add.at(impurity_decrease, (np.arange(trees)[:, None], feature), gain)
        levels.append((feature, cut))

    nonzero_decrease = impurity_decrease[impurity_decrease.any(axis=1)]
    return normalize_weights(
        (nonzero_decrease / nonzero_decrease.sum(axis=1, keepdims=True)).sum(axis=0)
    )


def _weighted_gini_impurity(counts: np.ndarray) -> np.ndarray:
    """Return Gini impurity times the row count, given the two class counts on the last axis."""
    return 2 * counts.prod(axis=-1) / counts.sum(axis=-1).clip(min=1)


def _candidate_values(
    levels: list, candidates: np.ndarray, tree: int, points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the flat index into ``candidates[tree]`` and the feature value for each candidate and row."""
    flat_values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    node = np.zeros(len(points), np.intp)
    for feature, cut in levels:
        node = 2 * node + (
            flat_values.take(row_offsets + feature[tree].take(node))
            > cut[tree].take(node)
        )
    indices = np.arange(0, candidates[tree].size, candidates.shape[2])[:, None] + node
    return (
        indices.ravel(),
        flat_values.take(row_offsets + candidates[tree].take(indices)).ravel(),
    )


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(mask, (0, -len(mask) % 64)), bitorder="little").view(
        "<u8"
    )


def _build_threshold_bitsets(
    points: np.ndarray, conditions: list[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return bitsets of the rows above each threshold, and an array of bitset indices per (features, cuts) pair."""
    features, cuts = (
        np.concatenate([array.ravel() for array in arrays])
        for arrays in zip(*conditions)
    )
    word, bit = np.divmod(np.arange(len(points)), 64)
    bit_masks = np.uint64(1) << bit.astype(np.uint64)
    bitsets = []
    bitset_indices = np.empty(len(cuts), np.intp)
    for feature, column in enumerate(points.T):
        cut_indices = np.flatnonzero(features == feature)
        values, ranks = np.unique(column, return_inverse=True)
        # Thresholds with no observed value between them share a bitset.
        first_above = values.searchsorted(cuts[cut_indices], "right")
        bin_by_rank = np.cumsum(np.bincount(first_above, minlength=len(values) + 1) > 0)
        bin_bitsets = np.zeros(
            (bin_by_rank[-1] + 1, math.ceil(len(points) / 64)), np.uint64
        )
        np.add.at(
            bin_bitsets.ravel(),
            (bin_by_rank[-1] - bin_by_rank[ranks]) * bin_bitsets.shape[1] + word,
            bit_masks,
        )
        bitset_indices[cut_indices] = (
            sum(map(len, bitsets)) + bin_by_rank[-1] - bin_by_rank[first_above]
        )
        bitsets.append(bin_bitsets.cumsum(axis=0))
    chunks = np.split(bitset_indices, np.cumsum([cut.size for _, cut in conditions]))
    return np.concatenate(bitsets), [
        chunk.reshape(cut.shape) for chunk, (_, cut) in zip(chunks, conditions)
    ]


def _build_node_bitsets(
    root: np.ndarray, above_bitsets: np.ndarray, splits: list[np.ndarray], tree: int
) -> np.ndarray:
    """Return a bitset of the rows in each node on the tree's deepest level."""
    nodes = root[None]
    for bitset_indices in splits:
        right_children = nodes & above_bitsets[bitset_indices[tree]]
        nodes = np.concatenate(
            [nodes ^ right_children, right_children], axis=1
        ).reshape(2 * len(nodes), -1)
    return nodes


def _update_candidate_ranges(
    levels: list,
    candidates: np.ndarray,
    known: np.ndarray,
    width: int,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Update ``known`` in place with each candidate's running minimum and negated maximum over the task's batches.

    When bitsets are used, only rows outside the current ranges need a tree traversal, and their number drops quickly.
    """
    points = to_matrix(batch["inputs"], width)
    low, neg_high = known
    if use_bitsets := candidates.shape[2] <= MAX_NODES_AS_BITS:
        range_conditions = [
            (candidates, np.nextafter(low, -np.inf)),
            (candidates, -neg_high),
        ]
        above_bitsets, (*splits, low_indices, high_indices) = _build_threshold_bitsets(
            points, [*levels, *range_conditions]
        )
        root = _pack_bits(np.ones(len(points), bool))
    for tree in range(len(candidates)):
        points_to_check = points
        if use_bitsets:
            out_of_range = _build_node_bitsets(root, above_bitsets, splits, tree) & (
                ~above_bitsets[low_indices[tree]] | above_bitsets[high_indices[tree]]
            )
            any_out_of_range = (
                np.bitwise_or.reduce(out_of_range, axis=(0, 1))
                .astype("<u8")
                .view(np.uint8)
            )
            points_to_check = points[
                np.unpackbits(
                    any_out_of_range, count=len(points), bitorder="little"
                ).view(bool)
            ]
        if len(points_to_check):
            indices, values = _candidate_values(
                levels, candidates, tree, points_to_check
            )
            np.minimum.at(low[tree].ravel(), indices, values)
            np.minimum.at(neg_high[tree].ravel(), indices, -values)
    return known


def _count_split_classes(
    levels: list,
    candidates: np.ndarray,
    cuts: np.ndarray,
    width: int,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Count the rows of each class on each side of every candidate split."""
    points = to_matrix(batch["inputs"], width)
    label = batch["label"].to_numpy()
    counts = np.zeros((*candidates.shape, 2, 2))
    if candidates.shape[2] > MAX_NODES_AS_BITS:
        for tree, tree_counts in enumerate(counts):
            indices, values = _candidate_values(levels, candidates, tree, points)
            count_indices = (
                4 * indices
                + 2 * (values > cuts[tree].take(indices))
                + np.tile(label, len(tree_counts))
            )
            tree_counts.flat = np.bincount(count_indices, minlength=tree_counts.size)
        return counts

    # Pad each class to a 64-bit word boundary so that classes never share a word. Padding rows belong to no node.
    class_indices = [np.flatnonzero(label == value) for value in (0, 1)]
    negatives, positives = (
        np.pad(rows, (0, 64 - len(rows) % 64), constant_values=-1)
        for rows in class_indices
    )
    order = np.append(negatives, positives)
    above_bitsets, (*splits, bitset_indices) = _build_threshold_bitsets(
        points[order], [*levels, (candidates, cuts)]
    )
    root = _pack_bits(order >= 0)

    def count_by_class(bitsets: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.bitwise_count(bitsets),
            [0, len(negatives) // 64],
            axis=-1,
            dtype=np.int32,
        )

    for tree, tree_counts in enumerate(counts):
        nodes = _build_node_bitsets(root, above_bitsets, splits, tree)
        tree_counts[:, :, 1] = count_by_class(
            nodes & above_bitsets[bitset_indices[tree]]
        )
        tree_counts[:, :, 0] = count_by_class(nodes) - tree_counts[:, :, 1]
    return counts
