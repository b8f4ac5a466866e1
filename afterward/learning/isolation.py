"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are rows that take few random splits to isolate.

By design each tree is built on a sample of 256 rows, so fitting is cheap at any scale. Most of the cost is in
scoring, which traverses every tree for every row on the executors and needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.arrays import to_matrix
from afterward.functions.columns import holds
from afterward.functions.draws import DEFAULT_SEED, uniform
from afterward.learning.training_set import spread
from afterward.session import register_module_by_value
from afterward.sources.scratch import checkpointed

register_module_by_value(__name__)

ROWS_PER_TREE = 256
OUTLIER_FRACTION = 0.02
# Bins in the score histogram that sets the outlier threshold. Unlike a quantile sketch, it is deterministic.
SCORE_BINS = 2**16


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored in heap order. Rows isolated early follow left children to the last level."""

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    sample_size: int

    @classmethod
    def fit(cls, samples: np.ndarray, rng: np.random.Generator) -> "IsolationForest":
        """Build a tree on each sample of points."""
        n_trees, size, _ = samples.shape
        n_leaves = 2 ** max(1, math.ceil(math.log2(size)))
        forest = cls(
            np.zeros((n_trees, n_leaves), int),
            np.full((n_trees, n_leaves), np.inf),
            np.zeros((n_trees, n_leaves)),
            size,
        )
        for tree, sample in enumerate(samples):
            forest._grow(tree, 1, sample, rng)
        return forest

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        return self.cut.shape[1].bit_length() - 1

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return ``2 ** (-mean path length / expected path length)`` per point. Anomalies score near 1."""
        flat_values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_length = np.zeros(len(points))
        for feature, cut, path_length in zip(self.feature, self.cut, self.path_length):
            node = np.ones(len(points), np.intp)
            for _ in range(self.depth):
                node = 2 * node + (
                    flat_values.take(row_offsets + feature.take(node)) > cut.take(node)
                )
            total_path_length += path_length.take(node - len(cut))
        return 2 ** (
            -total_path_length
            / len(self.cut)
            / max(_expected_path_length(self.sample_size), 1)
        )

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        low, high = points.min(axis=0), points.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if level == self.depth or not splittable.size:
            leaf = (node << (self.depth - level)) - self.cut.shape[1]
            self.path_length[tree, leaf] = level + _expected_path_length(len(points))
            return
        feature = splittable[rng.integers(len(splittable))]
        cut = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        self.feature[tree, node], self.cut[tree, node] = feature, cut
        right_mask = points[:, feature] > cut
        self._grow(tree, 2 * node, points[~right_mask], rng)
        self._grow(tree, 2 * node + 1, points[right_mask], rng)


def with_anomaly_scores(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    n_trees: int = 100,
    outlier_fraction: float = OUTLIER_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_outlier``, which flags roughly the top ``outlier_fraction`` of rows by score.

    Rows with a null feature get a null score and are not flagged.
    """
    n_features = len(feature_cols)
    feature_array = F.array(*[F.col(name).cast("double") for name in feature_cols])
    complete_df = df.dropna(subset=list(feature_cols))
    size = complete_df.count()
    if not size:
        return df.withColumns(
            {"anomaly_score": F.lit(None).cast("double"), "is_outlier": F.lit(False)}
        )

    rng = np.random.default_rng(seed)
    # Sample row indices from the whole table for each tree, then map each distinct index to its own random row.
    sample_indices = np.array(
        [
            rng.choice(size, min(ROWS_PER_TREE, size), replace=False)
            for _ in range(n_trees)
        ]
    )
    unique_indices, inverse = np.unique(sample_indices, return_inverse=True)
    draw = uniform(seed, "isolation", key)
    sampled_df = complete_df.filter(draw < 2 * len(unique_indices) / size).select(
        draw.alias("draw"), feature_array.alias("point")
    )
    forest = IsolationForest.fit(
        to_matrix(sampled_df.toArrow().sort_by("draw")["point"], n_features)[inverse],
        rng,
    )

    @F.arrow_udf("double")
    def anomaly_score(points: pa.Array) -> pa.Array:
        matrix = to_matrix(points, n_features)
        return pa.array(forest.score(matrix), mask=np.isnan(matrix).any(axis=1))

    scored_df = checkpointed(
        spread(df, size).withColumn("anomaly_score", anomaly_score(feature_array))
    )
    score_bin = F.floor(F.col("anomaly_score") * SCORE_BINS)
    bins, counts = np.array(
        sorted(scored_df.groupBy(score_bin.alias("bin")).count().dropna().collect())
    ).T
    max_inlier_bin = int(
        bins[np.searchsorted(np.cumsum(counts), (1 - outlier_fraction) * size)]
    )
    return scored_df.withColumn("is_outlier", holds(score_bin > max_inlier_bin))


def _expected_path_length(size: int) -> float:
    """Return the mean path length of an unsuccessful search in a random binary search tree of ``size`` rows."""
    return 2 * sum(1 / i for i in range(2, size + 1))
