"""Exact interventional SHAP values for gradient-boosted trees (Lundberg et al., 2020).

A tree's output is a sum over its leaves, and a row reaches a leaf when every feature on the path falls within
an interval. A leaf's contribution to a row's attributions therefore depends only on which path conditions the
row satisfies. Contributions are precomputed per condition bitmask and averaged over the background sample, so
each row needs one lookup per leaf and no cross join with the background rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.arrays import to_list_array, to_matrix
from afterward.functions.columns import collection_literal
from afterward.functions.draws import DEFAULT_SEED, uniform
from afterward.learning.training_set import spread
from afterward.session import register_module_by_value
from afterward.sources.scratch import new_scratch_dir

register_module_by_value(__name__)

BACKGROUND_ROWS = 100
# The lookup tables have 4 ** depth entries per tree.
MAX_DEPTH = 10
MIN_ROWS_PER_TASK = 200


@dataclass(frozen=True)
class TreeLeaves:
    """A tree's leaves: each leaf's log-odds, plus the feature and (low, high] interval of each path condition."""

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sample_background(
    df: DataFrame, key_col: str, size: int = BACKGROUND_ROWS, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Return the feature matrix of a reproducible random sample of encoded rows."""
    random_value = uniform(seed, "background", key_col)
    # Prefilter to about 10x the sample size so that each task does not send a full top-N of its own.
    sample_df = (
        df.filter(random_value < 10 * size / df.count())
        .orderBy(random_value, key_col)
        .limit(size)
    )
    return np.array(
        [row.features.toArray() for row in sample_df.select("features").collect()]
    )


def attributions(
    model: GBTClassificationModel,
    df: DataFrame,
    key_col: str,
    feature_names: Sequence[str],
    background: np.ndarray,
) -> DataFrame:
    """Compute the ``attribution`` per encoded row and feature. Each row's values sum to ``margin - base_value``."""
    trees = _read_trees(df.sparkSession, model)
    # Only process features used in a split. All other features have zero attribution.
    used_features = np.unique(np.concatenate([leaves.feature for leaves in trees]))
    trees = [
        replace(leaves, feature=np.searchsorted(used_features, leaves.feature))
        for leaves in trees
    ]
    background, num_features = background[:, used_features], len(used_features)

    @F.arrow_udf("array<double>")
    def explain(inputs: pa.Array, levels: pa.Array) -> pa.Array:
        shap_values = _compute_shap_values(
            trees, background, _extract_input_matrix(inputs, levels, used_features)
        )
        return to_list_array(
            shap_values.ravel(), np.full(len(inputs), num_features + 1)
        )

    index_map = dict(zip(used_features.tolist(), range(num_features)))
    feature_indices = [
        {"feature": name, "place": index_map.get(i)}
        for i, name in enumerate(feature_names)
    ]
    base_value = float(
        _compute_shap_values(trees, background, background)[:, -1].mean()
    )
    return (
        spread(df.select(key_col, "inputs", "levels"), df.count(), MIN_ROWS_PER_TASK)
        .select(key_col, explain("inputs", "levels").alias("figures"))
        .select(
            "*",
            F.inline(
                collection_literal(
                    feature_indices, "array<struct<feature: string, place: int>>"
                )
            ),
        )
        .select(
            key_col,
            "feature",
            F.zeroifnull(F.get("figures", "place")).alias("attribution"),
            F.lit(base_value).alias("base_value"),
            F.get("figures", num_features).alias("margin"),
        )
    )


def attribution_ranking(attributions_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute attribution, in descending order."""
    means_df = attributions_df.groupBy("feature").agg(
        F.avg(F.abs("attribution")).alias("mean_absolute_attribution")
    )
    return means_df.orderBy(F.desc("mean_absolute_attribution"), "feature")


def _extract_input_matrix(
    inputs: pa.Array, levels: pa.Array, feature_indices: np.ndarray
) -> np.ndarray:
    """Return a matrix of the selected features, one row per encoded row. Indices must be in ascending order."""
    numeric_values, active_indices = (
        to_matrix(array, len(array[0])) for array in (inputs, levels)
    )
    is_numeric = feature_indices < numeric_values.shape[1]
    indicators = (active_indices[:, :, None] == feature_indices[~is_numeric]).any(
        axis=1
    )
    return np.column_stack([numeric_values[:, feature_indices[is_numeric]], indicators])


def _compute_shap_values(
    trees: Sequence[TreeLeaves], background: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    """Return one row per sample with each feature's SHAP value, followed by the margin."""
    depth = trees[0].feature.shape[1]
    num_features = samples.shape[1]
    shapley_table = _build_shapley_table(depth).transpose(0, 2, 1).reshape(2**depth, -1)
    shap_values = np.zeros((num_features + 1, len(samples)))
    for leaves, background_masks, sample_masks in zip(
        trees,
        _iter_condition_masks(trees, background),
        _iter_condition_masks(trees, samples),
    ):
        offsets = np.arange(len(leaves.value))[:, None] * 2**depth
        mask_counts = np.bincount(
            (background_masks + offsets).ravel(), minlength=len(offsets) * 2**depth
        )
        mask_weights = (
            mask_counts.reshape(len(offsets), -1)
            * (leaves.value / len(background))[:, None]
        )
        tables = (mask_weights @ shapley_table).reshape(len(offsets), depth, -1)
        has_contribution = tables.any(axis=-1)
        for leaf, masks in enumerate(sample_masks):
            shap_values[-1, np.flatnonzero(masks == 2**depth - 1)] += leaves.value[leaf]
            indices = masks.astype(np.intp)
            for condition in np.flatnonzero(has_contribution[leaf]):
                shap_values[leaves.feature[leaf, condition]] += tables[
                    leaf, condition
                ].take(indices, mode="wrap")
    return shap_values.T


def _iter_condition_masks(
    trees: Sequence[TreeLeaves], samples: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree, yield a bitmask of satisfied path conditions per leaf and sample.

    The trees share a few thresholds per feature, so each threshold comparison is evaluated only once.
    """
    bounds = np.concatenate(
        [np.stack([leaves.low, leaves.high]) for leaves in trees], axis=1
    )
    features = np.concatenate([leaves.feature for leaves in trees])
    thresholds = np.unique(bounds)
    split_ids = features * len(thresholds) + thresholds.searchsorted(bounds)
    unique_ids = np.unique(split_ids)
    columns = np.ascontiguousarray(samples.T)
    dtype = np.min_scalar_type(2 ** features.shape[1] - 1)
    is_above = np.array(
        [
            columns[i] > thresholds[j]
            for i, j in zip(*np.divmod(unique_ids, len(thresholds)))
        ],
        dtype,
    )
    tree_offsets = np.cumsum([len(leaves.value) for leaves in trees])[:-1]
    for lows, highs in np.split(
        unique_ids.searchsorted(split_ids), tree_offsets, axis=1
    ):
        masks = np.zeros((len(lows), len(samples)), dtype)
        for low, high in zip(lows.T[::-1], highs.T[::-1]):
            masks += masks
            masks += is_above[low] & ~is_above[high]
        yield masks


def _build_shapley_table(depth: int) -> np.ndarray:
    """Precompute Shapley values for a leaf with value 1, indexed by background mask, row mask and condition.

    The leaf is reached when the coalition includes every condition that only the row satisfies and excludes every
    condition that only the background satisfies. It is unreachable if any condition is satisfied by neither.
    """
    satisfied = (np.arange(2**depth)[:, None] >> np.arange(depth)) & 1
    diff = satisfied[None, :, :] - satisfied[:, None, :]
    num_included = (diff > 0).sum(axis=-1, keepdims=True)
    num_excluded = (diff < 0).sum(axis=-1, keepdims=True)
    factorial = np.array([math.factorial(size) for size in range(depth + 1)])
    probability = (
        factorial[num_included]
        * factorial[num_excluded]
        / factorial[num_included + num_excluded]
    )
    reachable = (satisfied[None, :, :] | satisfied[:, None, :]).all(
        axis=-1, keepdims=True
    )
    return (
        reachable
        * probability
        * diff
        / np.where(diff > 0, num_included, num_excluded).clip(min=1)
    )


def _read_trees(spark: SparkSession, model: GBTClassificationModel) -> list[TreeLeaves]:
    """Extract the model's trees. MLlib exposes their nodes to Python only through a saved model's Parquet files."""
    depth = max(1, model.getMaxDepth())
    if depth > MAX_DEPTH:
        raise ValueError(f"trees deeper than {MAX_DEPTH} cannot be explained")
    model_dir = new_scratch_dir(spark)
    model.write().session(spark).save(model_dir)
    model_df = spark.read.parquet(f"{model_dir}/data").selectExpr(
        "treeID", "nodeData.*"
    )
    nodes_df = model_df.select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split"
    )
    nodes = {
        (tree_id, node_id): fields for tree_id, node_id, *fields in nodes_df.collect()
    }

    def iter_leaves(tree_id: int, node_id: int, intervals: dict) -> Iterator[tuple]:
        value, left, right, (feature, split_values, num_categories) = nodes[
            tree_id, node_id
        ]
        if left < 0:
            conditions = [
                (feature_index, *interval)
                for feature_index, interval in intervals.items()
            ]
            # Pad short paths with always-true conditions, which have zero attribution.
            yield value, *zip(
                *conditions, *[(0, -np.inf, np.inf)] * (depth - len(conditions))
            )
            return
        if num_categories > 0:
            # A split on a binary feature stores the category that goes left instead of a threshold.
            (left, right), split_values = (
                (right, left) if split_values[0] else (left, right)
            ), [0.5]
        low, high = intervals.get(feature, (-np.inf, np.inf))
        yield from iter_leaves(
            tree_id, left, {**intervals, feature: (low, min(high, split_values[0]))}
        )
        yield from iter_leaves(
            tree_id, right, {**intervals, feature: (max(low, split_values[0]), high)}
        )

    trees = []
    for tree_id, weight in enumerate(model.treeWeights):
        value, *conditions = map(np.array, zip(*iter_leaves(tree_id, 0, {})))
        # MLlib's weighted sum of trees is half the log-odds.
        trees.append(TreeLeaves(2 * weight * value, *conditions))
    return trees
