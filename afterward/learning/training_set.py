"""Encoded training data, partitioned and checkpointed for iterative model fitting."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.learning.steps import Design, feature_vector
from afterward.operators.metrics import count_by_class
from afterward.session import register_module_by_value
from afterward.sources.scratch import checkpointed

register_module_by_value(__name__)

# Minimum rows to justify a task's overhead, and rows per core above which existing partitions saturate the cluster.
MIN_ROWS_PER_TASK = 1_000
LARGE_INPUT_ROWS_PER_CORE = 1_000_000
# Target partition count for tree training, and the partition size above which more partitions are added.
TREE_PARTITIONS = 8
TREE_ROWS_PER_PARTITION = 250_000


def spread(
    df: DataFrame, size: int, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition a small, compute-heavy input of ``size`` rows across the cores. Large inputs are not shuffled.

    Use only when the result does not depend on partitioning.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if size > num_cores * LARGE_INPUT_ROWS_PER_CORE:
        return df
    return df.repartition(min(num_cores, max(1, math.ceil(size / min_rows_per_task))))


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows with ``label``, ``inputs``, ``levels`` and any passthrough columns, such as ``fold``."""

    rows: DataFrame
    names: list[str]
    shape: tuple[int, int]
    positives: int
    negatives: int

    @classmethod
    def of(
        cls, df: DataFrame, design: Design, label_col: str, keep: Sequence[str] = ()
    ) -> "TrainingSet":
        """Encode and checkpoint the rows to avoid repeating preprocessing on every pass."""
        positives, negatives = count_by_class(df, label_col, []).first()
        if not (positives and negatives):
            raise ValueError(
                f"training needs both classes, not {positives} positive and {negatives} negative rows"
            )
        encoded_df = design.encode(spread(df, positives + negatives))
        checkpointed_df = checkpointed(
            encoded_df.selectExpr(f"{label_col} AS label", "inputs", "levels", *keep)
        )
        return cls(checkpointed_df, design.names, design.shape, positives, negatives)

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.positives + self.negatives

    @cached_property
    def vectors(self) -> DataFrame:
        """The ``label`` and MLlib ``features`` columns, with partitioning and order determined only by the data.

        MLlib samples per partition, so this ensures a given seed produces the same trees on any cluster.
        Duplicate rows are counted and distributed in chunks, which avoids skew even if one row dominates the table.

        MLlib also picks split thresholds from a sample, which could miss a rare binary feature, so binary
        features are declared in the column metadata.
        """
        min_partitions = min(TREE_PARTITIONS, math.ceil(self.size / MIN_ROWS_PER_TASK))
        num_partitions = max(
            min_partitions, math.ceil(self.size / TREE_ROWS_PER_PARTITION)
        )
        counts_df = self.rows.groupBy("label", "inputs", "levels").count()
        chunks_df = counts_df.withColumn(
            "first", F.explode(F.sequence(F.lit(1), "count", F.lit(MIN_ROWS_PER_TASK)))
        )
        # Round before hashing, because the low-order bits of a fitted mean vary with summation order.
        chunk_hash = F.xxhash64(
            "label",
            F.transform("inputs", lambda value: F.rint(value * 1e6)),
            "levels",
            "first",
        )
        partitioned_df = (
            chunks_df.withColumn("draw", chunk_hash)
            .repartition(num_partitions, "draw")
            .sortWithinPartitions("draw", "inputs")
        )
        copy_index = F.explode(
            F.sequence(
                "first", F.least("count", F.col("first") + MIN_ROWS_PER_TASK - 1)
            )
        )
        features = feature_vector(self.shape[0], len(self.names)).alias("features")
        vectors_df = checkpointed(
            partitioned_df.select("label", features, copy_index).select(
                "label", "features"
            )
        )

        binary_checks = [
            f"bool_and(inputs[{i}] IN (0, 1))" for i in range(self.shape[0])
        ]
        (is_binary,) = self.rows.selectExpr(
            f"array({', '.join(binary_checks)})"
        ).first()
        binary_attrs = [
            {"idx": i}
            for i in range(len(self.names))
            if i >= len(is_binary) or is_binary[i]
        ]
        attributes = {
            "attrs": {"binary": binary_attrs} if binary_attrs else {},
            "num_attrs": len(self.names),
        }
        return vectors_df.withMetadata("features", {"ml_attr": attributes})

    def without_fold(self, fold: int) -> "TrainingSet":
        """Return a training set that excludes the given fold."""
        train_df = self.rows.filter(F.col("fold") != fold)
        return replace(
            self,
            rows=train_df,
            **count_by_class(train_df, "label", []).first().asDict(),
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Temporarily cache the rows on the executors for repeated scans. Lost blocks reload from the checkpoint."""
        self.rows.persist()
        try:
            yield
        finally:
            self.rows.unpersist()

    def total(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Map each batch to an array of the given shape and return the element-wise sum."""
        return _reduce(self.rows, batch_fn, shape, np.add, F.sum, 0.0)

    def minimum(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Map each batch to an array of the given shape and return the element-wise minimum."""
        return _reduce(self.rows, batch_fn, shape, np.minimum, F.min, np.inf)

    def sparse_total(
        self, batch_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each batch to a sparse ``(indices, values)`` array and return the element-wise sum."""

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            indices = np.zeros(0, np.int64)
            values = np.zeros(0)
            for batch_indices, batch_values in map(batch_fn, batches):
                indices, inverse = np.unique(
                    np.append(indices, batch_indices), return_inverse=True
                )
                values = np.bincount(inverse, np.append(values, batch_values))
            yield pa.record_batch({"cell": indices, "value": values})

        return _aggregate_partitions(self.rows, summarize_partition, F.sum)


def _reduce(
    df: DataFrame,
    batch_fn: Callable,
    shape: tuple,
    combine_fn: Callable,
    agg_fn: Callable,
    identity: float,
):
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.full(shape, identity)
        for batch in batches:
            combine_fn(acc, batch_fn(batch), out=acc)
        indices = np.flatnonzero(acc != identity)
        yield pa.record_batch({"cell": indices, "value": acc.ravel()[indices]})

    result = np.full(shape, identity)
    result.put(*_aggregate_partitions(df, summarize_partition, agg_fn))
    return result


def _aggregate_partitions(
    df: DataFrame, partition_fn: Callable, agg_fn: Callable
) -> tuple[np.ndarray, ...]:
    """Pre-aggregate each partition and merge the results in Spark, so the driver collects only one array."""
    partials_df = df.mapInArrow(partition_fn, "cell bigint, value double")
    combined = partials_df.groupBy("cell").agg(agg_fn("value").alias("value")).toArrow()
    return combined["cell"].to_numpy(), combined["value"].to_numpy()
