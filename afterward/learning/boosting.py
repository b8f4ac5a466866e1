"""Histogram-based gradient boosting for large datasets, matching MLlib's thresholds, targets and leaf values.

MLlib reads every feature of every row at each level of each tree. This implementation caches rows as columns of
compact bin indices, with one column per categorical feature regardless of cardinality. Each scan aggregates only the
smaller child of each split; the sibling's histogram is derived by subtraction from the parent's. Only these
aggregates are collected to the driver. The result is returned as an MLlib model.
"""

import json
import math
import pickle
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.arrays import to_matrix
from afterward.learning.training_set import TrainingSet
from afterward.session import register_module_by_value
from afterward.sources.scratch import new_scratch_dir
from afterward.sources.tables import create_small_dataframe

register_module_by_value(__name__)

# With fewer rows, scan startup overhead dominates; with deeper trees, finding each node's rows does.
MIN_ROWS = 250_000
DEPTHS = range(1, 11)
# MLlib computes split thresholds from a sample of about this many rows.
SPLIT_SAMPLE_ROWS = 10_000
BATCHES_PER_BLOCK = 12
# Rows are aggregated in slices of about this many bin indices so that each slice fits in the CPU cache.
CELLS_PER_SLICE = 32_768
TREES_PER_CHECKPOINT = 25
# Gains below this are just floating-point error between two equal means.
MIN_GAIN = 1e-28

NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# A tree's splits as (node, bin index, feature index) tuples. Split n creates nodes 2n + 1 and 2n + 2.
Splits = Sequence[tuple[int, int, int]]


@dataclass(frozen=True)
class HistogramBins:
    """Histogram layout: one bin (cell) per interval of the numeric ``cuts``, one for no category, one per indicator."""

    cuts: Sequence[np.ndarray]
    flags: frozenset[int]
    width: int

    @property
    def starts(self) -> list[int]:
        """The index of each numeric feature's first bin, followed by the index of the no-category bin."""
        return np.cumsum([0, *(len(cuts) + 1 for cuts in self.cuts)]).tolist()

    @property
    def size(self) -> int:
        """The total number of bins."""
        return self.starts[-1] + 1 + self.width - len(self.cuts)

    def of(self, batch: pa.RecordBatch, num_categorical: int) -> np.ndarray:
        """Return each row's bin index for every numeric and categorical column, shaped (columns, rows)."""
        inputs = to_matrix(batch["inputs"], len(self.cuts))
        levels = to_matrix(batch["levels"], num_categorical)
        binned = [
            start + cuts.searchsorted(values)
            for start, cuts, values in zip(self.starts, self.cuts, inputs.T)
        ]
        indicator_bins = self.starts[-1] + (levels.T + 1 - len(self.cuts)).clip(min=0)
        return np.array([*binned, *indicator_bins], np.min_scalar_type(self.size))

    def upper_sides(self, histogram: np.ndarray) -> np.ndarray:
        """Return the upper child's sums for a split at each bin: that bin and above if numeric, else that category."""
        starts = self.starts
        upper_sums = histogram[..., :-1].copy()
        for start, end in zip(starts, starts[1:]):
            upper_sums[..., start:end] = histogram[..., start:end][..., ::-1].cumsum(
                axis=-1
            )[..., ::-1]
        upper_sums[..., starts[-1]] = 0
        return upper_sums

    def condition(self, cell: int) -> tuple[int, float]:
        """Return the feature index and threshold for a split at the given bin."""
        starts = self.starts
        if cell > starts[-1]:
            return len(self.cuts) + cell - starts[-1] - 1, 0.5
        feature = int(np.searchsorted(starts, cell, "right")) - 1
        return feature, self.cuts[feature][cell - starts[feature] - 1]


@dataclass(frozen=True)
class Block:
    """Binned rows of a single class, with their current scores and the sum of squared targets for each fitted node."""

    label: int
    cells: np.ndarray
    numbers: int
    squares: np.ndarray
    scores: np.ndarray | None = None

    def targets(self, rows: np.ndarray | slice, unit: float) -> np.ndarray:
        """Return the next tree's targets: initially -1/1 labels, then log-loss pseudo-residuals rounded to ``unit``."""
        sign = 2.0 * self.label - 1
        if self.scores is None:
            return np.full(self.cells.shape[1], sign)[rows]
        with np.errstate(over="ignore"):
            return (
                np.rint(4 * sign / unit / (1 + np.exp(2 * sign * self.scores[rows])))
                * unit
            )

    def reached(self, splits: Splits) -> dict[int, np.ndarray]:
        """Return a boolean mask of the rows assigned to each leaf."""
        masks = {0: np.ones(self.cells.shape[1], bool)}
        for split_idx, (node, cell, feature) in enumerate(splits):
            if feature < self.numbers:
                upper_mask = self.cells[feature] >= cell
            else:
                upper_mask = (self.cells[self.numbers :] == cell).any(axis=0)
            upper_mask &= masks[node]
            masks[2 * split_idx + 1], masks[2 * split_idx + 2] = (
                masks.pop(node) ^ upper_mask,
                upper_mask,
            )
        return masks

    def sums(
        self, splits: Splits, nodes: Sequence[int], size: int, unit: float
    ) -> np.ndarray:
        """Build histograms indexed by node, statistic (count, target sum), class and bin. An extra bin holds totals."""
        masks = self.reached(splits)
        histograms = np.zeros((len(nodes), 2, 2, size + 1))
        step = math.ceil(max(CELLS_PER_SLICE, size) / len(self.cells))
        for node, (counts, target_sums) in zip(nodes, histograms[:, :, self.label]):
            rows = np.flatnonzero(masks[node])
            targets = self.targets(rows, unit)
            counts[-1], target_sums[-1] = len(rows), targets.sum()
            for start in range(0, len(rows), step):
                cells = (
                    self.cells.take(rows[start : start + step], axis=1)
                    .T.astype(np.intp, order="C")
                    .ravel()
                )
                counts[:-1] += np.bincount(cells, minlength=size)
                target_sums[:-1] += np.bincount(
                    cells, targets[start : start + step].repeat(len(self.cells)), size
                )
        return histograms

    def after(self, splits: Splits, votes: np.ndarray, unit: float) -> "Block":
        """Return a copy of the block updated with a new tree's predictions and per-node sums of squared targets."""
        leaf_ids = np.empty(self.cells.shape[1], np.intp)
        for node, mask in self.reached(splits).items():
            leaf_ids[np.flatnonzero(mask)] = node
        squares = np.bincount(
            leaf_ids, self.targets(slice(None), unit) ** 2, len(votes)
        )
        for split_idx, (node, _, _) in reversed(list(enumerate(splits))):
            squares[node] = squares[2 * split_idx + 1] + squares[2 * split_idx + 2]
        scores = (
            votes[leaf_ids] if self.scores is None else self.scores + votes[leaf_ids]
        )
        return replace(self, scores=scores, squares=np.append(self.squares, squares))


def fit(estimator: GBTClassifier, training: TrainingSet) -> GBTClassificationModel:
    """Fit the model that the estimator would produce with balanced class weights and no row or feature subsampling.

    Ties in gain go to the first split, whereas MLlib's choice depends on floating-point rounding.
    """
    weights = np.array([1.0, training.negatives / training.positives])
    cells = _compute_histogram_bins(
        training, weights, estimator.getMaxBins(), estimator.getSeed()
    )
    # Multiples of this unit sum exactly, so results do not depend on partitioning or on which child was scanned.
    unit = 2.0 ** (training.size.bit_length() - 51)
    rates = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    blocks = _build_block_rdd(training, cells)
    cached_rdds = []
    trees = []
    try:
        for tree_id, rate in enumerate(rates):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_id and tree_id % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            splits, node_stats = _grow(blocks, cells, weights, unit, estimator)
            trees.append((splits, node_stats))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            weight_sums, target_sums = (node_stats @ weights).T
            blocks = blocks.map(
                partial(_update_block, splits, rate * target_sums / weight_sums, unit)
            )
        squares = _total(blocks, lambda block: weights[block.label] * block.squares)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    squares_by_tree = np.split(
        squares, np.cumsum([len(node_stats) for _, node_stats in trees])
    )
    nodes = [
        list(_serialize_nodes(*tree, sum_sq, cells, weights))
        for tree, sum_sq in zip(trees, squares_by_tree)
    ]
    return _build_mllib_model(
        training.rows.sparkSession, estimator, nodes, rates, cells.width
    )


def _compute_histogram_bins(
    training: TrainingSet, weights: np.ndarray, bins: int, seed: int
) -> HistogramBins:
    """Bin numeric features at MLlib's thresholds, so both implementations give the same model for a given seed."""
    df = training.vectors
    num_numeric = training.shape[0]
    spark = df.sparkSession
    fraction = min(1.0, SPLIT_SAMPLE_ROWS / training.size)
    flags = frozenset(
        attr["idx"]
        for attr in df.schema["features"].metadata["ml_attr"]["attrs"].get("binary", [])
    )
    # Sample on the JVM because the PySpark samplers would select different rows than MLlib does.
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    jdf = spark._jsparkSession.createDataFrame(
        df._jdf.rdd().sample(False, fraction, sample_seed), df._jdf.schema()
    )
    inputs = F.slice(vector_to_array(F.col("features")), 1, num_numeric).alias("inputs")
    sample = DataFrame(jdf, spark).select("label", inputs).toArrow()
    row_weights = weights[sample["label"].to_numpy().astype(int)]
    expected_weight = fraction * 2 * training.negatives
    cuts = [
        (
            np.array([0.5])
            if feature in flags
            else _cuts(values, row_weights, expected_weight, min(bins, training.size))
        )
        for feature, values in enumerate(to_matrix(sample["inputs"], num_numeric).T)
    ]
    return HistogramBins(cuts, flags, len(training.names))


def _cuts(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, bins: int
) -> np.ndarray:
    """Return midpoint thresholds for roughly equal-weight bins. Leftover ``expected_weight`` goes to the value 0."""
    values, weights = values[values != 0], weights[values != 0]
    if expected_weight - weights.sum() > 100 * np.finfo(float).eps * len(values):
        values = np.append(values, 0)
        weights = np.append(weights, expected_weight - weights.sum())
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum()
    cuts = []
    target_weight = expected_weight / bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            cuts.append(midpoint)
            target_weight += expected_weight / bins
    return np.array(cuts)


def _build_block_rdd(training: TrainingSet, cells: HistogramBins) -> RDD:
    """Build an RDD of ``Block`` fields, stored as plain dicts because executors may not have this package installed."""
    num_numeric, num_categorical = training.shape

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned = (
            (batch["label"].to_numpy() == 1, cells.of(batch, num_categorical))
            for batch in batches
        )
        for group in batched(binned, BATCHES_PER_BLOCK):
            labels, columns = (
                np.concatenate(arrays, axis=-1) for arrays in zip(*group)
            )
            for label in np.unique(labels):
                payload = pickle.dumps(columns.compress(labels == label, axis=1))
                yield pa.record_batch({"label": [int(label)], "cells": [payload]})

    blocks_df = training.rows.select("label", "inputs", "levels").mapInArrow(
        serialize, "label bigint, cells binary"
    )
    return blocks_df.rdd.map(
        lambda row: vars(
            Block(row.label, pickle.loads(row.cells), num_numeric, np.zeros(0))
        )
    )


def _update_block(splits: Splits, votes: np.ndarray, unit: float, fields: dict) -> dict:
    return vars(Block(**fields).after(splits, votes, unit))


def _total(blocks: RDD, agg_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Sum ``agg_fn`` over all blocks, using a tree reduction whose depth grows with the partition count."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), 100)))
    return blocks.map(lambda fields: agg_fn(Block(**fields))).treeReduce(np.add, depth)


def _grow(
    blocks: RDD,
    cells: HistogramBins,
    weights: np.ndarray,
    unit: float,
    estimator: GBTClassifier,
) -> tuple[Splits, np.ndarray]:
    """Grow a tree with one scan per level. Return its splits and each node's row count and target sum by class."""

    def scan(nodes: list[int]) -> np.ndarray:
        return _total(
            blocks,
            partial(Block.sums, splits=splits, nodes=nodes, size=cells.size, unit=unit),
        )

    splits = []
    (root_hist,) = scan([0])
    level_hists, stats = {0: root_hist}, [root_hist[..., -1]]
    for remaining_depth in reversed(range(estimator.getMaxDepth())):
        branches = []
        for node, hist in sorted(level_hists.items()):
            upper = np.moveaxis(cells.upper_sides(hist), -1, 0)
            lower = hist[..., -1] - upper
            min_count = np.minimum(lower[:, 0].sum(axis=-1), upper[:, 0].sum(axis=-1))
            gains = np.where(
                min_count >= estimator.getMinInstancesPerNode(),
                _split_gain(lower, upper, weights),
                0,
            )
            best_bin = int(gains.argmax())
            if gains[best_bin] > MIN_GAIN:
                splits.append((node, best_bin, cells.condition(best_bin)[0]))
                stats += [lower[best_bin].copy(), upper[best_bin].copy()]
                children = sorted(
                    (len(stats) - 2, len(stats) - 1),
                    key=lambda child: stats[child][0].sum(),
                )
                branches.append((hist, *children))
        if not (branches and remaining_depth):
            break
        level_hists = {}
        for (hist, smaller, larger), smaller_hist in zip(
            branches, scan([smaller for _, smaller, _ in branches])
        ):
            level_hists[smaller], level_hists[larger] = (
                smaller_hist,
                hist - smaller_hist,
            )
    return splits, np.array(stats)


def _split_gain(
    lower: np.ndarray, upper: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a split's variance reduction from each child's row count and target sum by class."""
    (lo_weight, lo_sum), (hi_weight, hi_sum) = (
        (stats * weights).sum(axis=-1).T for stats in (lower, upper)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        return (
            lo_weight
            * hi_weight
            * ((lo_sum / lo_weight - hi_sum / hi_weight) / (lo_weight + hi_weight)) ** 2
        )


def _serialize_nodes(
    splits: Splits,
    stats: np.ndarray,
    squares: np.ndarray,
    cells: HistogramBins,
    weights: np.ndarray,
) -> Iterator[tuple]:
    """Yield a tree's nodes in MLlib's persistence format."""
    weight_sums, target_sums = (stats @ weights).T
    means, branches = target_sums / weight_sums, {}
    for split_idx, (node, cell, _) in enumerate(splits):
        children, (feature, threshold) = (
            2 * split_idx + 1,
            2 * split_idx + 2,
        ), cells.condition(cell)
        gain = _split_gain(*stats[list(children)], weights)
        if feature in cells.flags:
            # A split on a binary feature stores the left child's category, which is the one with the lower mean.
            left, right = sorted(children, key=means.__getitem__)
            branches[node] = gain, left, right, (feature, [float(left > right)], 2)
        else:
            branches[node] = gain, *children, (feature, [threshold], -1)
    for node, (mean, *impurity_stats) in enumerate(
        zip(means, weight_sums, target_sums, squares)
    ):
        branch = branches.get(node, (-1.0, -1, -1, (-1, [], -1)))
        yield node, mean, squares[node] / weight_sums[
            node
        ] - mean**2, impurity_stats, int(stats[node, 0].sum()), *branch


def _build_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[list],
    rates: Sequence[float],
    width: int,
) -> GBTClassificationModel:
    """Write the trees as a saved model and load it back, since MLlib cannot accept trees directly from Python."""
    param_map = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(class_name: str, uid: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            dict(
                header,
                timestamp=int(1000 * time.time()),
                paramMap=params,
                defaultParamMap={},
                **extra,
            )
        )

    tree_params = {
        k: param_map[k]
        for k in (
            "impurity",
            "maxDepth",
            "minInstancesPerNode",
            "predictionCol",
            "seed",
        )
    }
    tree_rows = [
        (
            i,
            build_metadata(
                "regression.DecisionTreeRegressionModel",
                f"{estimator.uid}_{i}",
                tree_params,
            ),
            rate,
        )
        for i, rate in enumerate(rates)
    ]
    sizes = {"numFeatures": width, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", estimator.uid, param_map, **sizes
    )
    node_rows = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    path = new_scratch_dir(spark)
    create_small_dataframe(spark, [[model_metadata]], "value string").coalesce(
        1
    ).write.text(f"{path}/metadata")
    create_small_dataframe(
        spark, tree_rows, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    create_small_dataframe(spark, node_rows, NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTClassificationModel.read().session(spark).load(path)
