"""Resampling for imbalanced training data. Inputs need a unique integer key and a 0/1 label."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.draws import DEFAULT_SEED, random_hash, random_index, uniform
from afterward.operators.encoding import compute_moments
from afterward.operators.joins import lookup
from afterward.operators.metrics import count_by_class
from afterward.operators.neighbors import find_nearest_neighbors
from afterward.operators.ordering import with_row_number, with_running_totals
from afterward.operators.splits import with_stratified_split
from afterward.session import run_concurrently, get_shuffle_partitions

NUM_NEIGHBORS = 5
# A base row that needs more synthetic samples than this is split across several tasks.
SAMPLES_PER_TASK = 10_000
# Distance, in standard deviations, that separates rows with different ``within`` values.
GROUP_SEPARATION_DISTANCE = 1e9


class Imbalance(NamedTuple):
    """The minority class's label and size, and the rows needed to balance it (0 if there is only one class)."""

    minority: int
    size: int
    shortfall: int

    @classmethod
    def of(cls, rows: DataFrame, label: str) -> "Imbalance":
        """Compute the imbalance from the class counts."""
        positives, negatives = count_by_class(rows, label, []).first()
        size = min(positives, negatives)
        return cls(
            int(positives <= negatives), size, abs(positives - negatives) if size else 0
        )


def oversample(
    rows: DataFrame, key: str, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the classes by appending minority rows sampled with replacement."""
    minority_label, size, shortfall = Imbalance.of(rows, label)
    indexed_minority = with_row_number(
        rows.filter(F.col(label) == minority_label), [key], name="_position"
    )
    sampled_indices = rows.sparkSession.range(shortfall).select(
        random_index(size, seed, "oversample", "id").alias("_position")
    )
    return rows.unionByName(
        lookup(sampled_indices, indexed_minority, "_position", "inner").drop(
            "_position"
        )
    )


def undersample(
    rows: DataFrame, key: str, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all minority rows and an equally sized random sample of the majority class."""

    def get_sample_sizes(
        class_counts: Mapping[int, int],
    ) -> Mapping[int, Sequence[int]]:
        return {
            class_label: [min(class_counts.values())] for class_label in class_counts
        }

    return (
        with_stratified_split(rows, "_surplus", key, label, get_sample_sizes, seed)
        .filter("_surplus = 0")
        .drop("_surplus")
    )


def smote(
    rows: DataFrame,
    key: str,
    label: str,
    measures: Sequence[str],
    seed: int = DEFAULT_SEED,
    within: str | None = None,
) -> DataFrame:
    """Generate synthetic minority samples to balance the classes (Chawla et al., 2002).

    Each sample interpolates ``measures`` by a random fraction, ``gap``, between a base row and one of its five
    nearest minority neighbors. Other columns are copied from the base row. Sample counts per base row differ
    by at most one. The ``measures`` columns must not be null.
    Pass a fold column as ``within`` to restrict neighbors to the same fold and prevent data leakage.
    """
    imbalance = Imbalance.of(rows, label)
    points = _with_scaled_points(rows, key, measures, within).filter(
        F.col(label) == imbalance.minority
    )
    base_rows = _with_neighbors(points, measures)
    return _generate_synthetic_samples(
        base_rows, points, F.lit(1), imbalance, measures, seed
    ).drop(key)


def adasyn(
    rows: DataFrame,
    key: str,
    label: str,
    measures: Sequence[str],
    seed: int = DEFAULT_SEED,
    within: str | None = None,
) -> DataFrame:
    """Generate samples like ``smote``, weighting each base row by its ``majority_neighbors`` (He et al., 2008)."""
    imbalance = Imbalance.of(rows, label)
    points = _with_scaled_points(rows, key, measures, within)
    is_minority = F.col(label) == imbalance.minority
    minority = points.filter(is_minority)
    base_rows, all_class_neighbors = run_concurrently(
        rows.sparkSession,
        [
            lambda: _with_neighbors(minority, measures),
            lambda: _with_neighbors(points, measures, is_minority),
        ],
    )
    pairs = all_class_neighbors.select(
        "id", F.explode("neighbors").alias("neighbor_id")
    )
    majority_pairs = lookup(
        pairs, minority.selectExpr("id AS neighbor_id"), "neighbor_id", "left_anti"
    )
    majority_counts = majority_pairs.groupBy("id").agg(
        F.count("*").cast("int").alias("majority_neighbors")
    )
    weight = F.col("majority_neighbors")
    return _generate_synthetic_samples(
        base_rows.join(majority_counts, "id"),
        minority,
        weight,
        imbalance,
        measures,
        seed,
    ).drop(key)


def append_synthetic_samples(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Union the training rows with samples from ``smote`` or ``adasyn``. Synthetic rows have a null key."""
    return rows.unionByName(samples, allowMissingColumns=True).select(rows.columns)


def _with_scaled_points(
    rows: DataFrame, key: str, measures: Sequence[str], within: str | None
) -> DataFrame:
    """Add ``id`` and a ``point`` vector: ``measures`` scaled to unit variance, plus a dimension for ``within``."""
    # Round to float32: the low-order bits depend on summation order and would otherwise affect tie-breaking.
    stddevs = {
        name: float(np.float32(stddev or 0))
        for name, (_, stddev) in compute_moments(rows, measures).items()
    }
    scaled_features = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in stddevs.items()
    ]
    group_offset = F.col(within) * GROUP_SEPARATION_DISTANCE if within else F.lit(0.0)
    return rows.withColumns(
        {"id": F.col(key), "point": F.array(*scaled_features, group_offset)}
    )


def _with_neighbors(
    points: DataFrame, measures: Sequence[str], query_filter: Column | None = None
) -> DataFrame:
    return find_nearest_neighbors(
        points,
        len(measures) + 1,
        NUM_NEIGHBORS,
        query_filter,
        max_distance=GROUP_SEPARATION_DISTANCE / 2,
    )


def _generate_synthetic_samples(
    base_rows: DataFrame,
    minority: DataFrame,
    weight: Column,
    imbalance: Imbalance,
    measures: Sequence[str],
    seed: int,
) -> DataFrame:
    """Allocate samples to base rows in proportion to ``weight`` and interpolate each toward a random neighbor."""
    random_order = [random_hash(seed, "base", "id"), "id"]
    weighted = with_running_totals(
        base_rows.filter("size(neighbors) > 0").drop("point"),
        random_order,
        {"weight": weight},
    )

    def count_samples_up_to(cumulative_weight: Column) -> Column:
        numerator = cumulative_weight.cast("decimal(19,0)") * imbalance.shortfall
        return F.call_function("div", numerator, F.col("weight_total"))

    first_id = count_samples_up_to(F.col("weight_so_far") - weight) + 1
    last_id = count_samples_up_to(F.col("weight_so_far"))
    batches = (
        weighted.withColumns({"first": first_id, "last": last_id})
        .filter("first <= last")
        .withColumn(
            "first", F.explode(F.sequence("first", "last", F.lit(SAMPLES_PER_TASK)))
        )
        .repartition(
            min(
                imbalance.shortfall // SAMPLES_PER_TASK + 1,
                get_shuffle_partitions(base_rows.sparkSession),
            ),
            "first",
        )
    )
    sample_ids = F.sequence(
        "first", F.least("last", F.col("first") + (SAMPLES_PER_TASK - 1))
    )
    neighbor_index = random_index(
        F.size("neighbors"), seed, "neighbor", "sample_id"
    ).cast("int")
    samples = batches.withColumn("sample_id", F.explode(sample_ids)).withColumns(
        {
            "neighbor_id": F.get("neighbors", neighbor_index),
            "gap": uniform(seed, "gap", "sample_id"),
        }
    )

    neighbor_features = minority.select(
        F.col("id").alias("neighbor_id"), F.struct(*measures).alias("target")
    )
    interpolated = {
        name: F.expr(f"`{name}` + gap * (double(target.`{name}`) - `{name}`)")
        for name in measures
    }
    base_columns = [
        name for name in base_rows.columns if name not in ("id", "point", "neighbors")
    ]
    return (
        lookup(samples, neighbor_features, "neighbor_id", "inner")
        .withColumns(interpolated)
        .select(
            "sample_id",
            F.col("id").alias("base_id"),
            "neighbor_id",
            "gap",
            *base_columns,
        )
    )
