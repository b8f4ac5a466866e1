"""Tests that bitset-based counting and per-row traversal produce the same trees."""

import numpy as np
import pyarrow as pa

from afterward.learning import extra_trees
from afterward.learning.steps import Design
from afterward.learning.training_set import TrainingSet


def test_bitset_and_per_row_importances_match(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "199"})
    feature_exprs = (
        "hash(id, 1) / 1e9 AS a",
        "pmod(hash(id, 2), 5) - 2 AS b",
        "int(id = 1500) AS rare",
        "7 AS constant",
    )
    df = spark.range(2000).selectExpr(
        *feature_exprs, "int(a * b + pmod(hash(id, 3), 4) > 4) AS label"
    )
    training = TrainingSet.of(df, Design([], df.columns[:-1]), "label")
    bitset_importances = extra_trees.extra_trees_importances(
        training, trees=8, max_depth=4
    )
    monkeypatch.setattr(extra_trees, "MAX_NODES_AS_BITS", 0)
    np.testing.assert_array_equal(
        bitset_importances,
        extra_trees.extra_trees_importances(training, trees=8, max_depth=4),
    )


def test_traverses_trees_only_for_rows_outside_known_ranges(monkeypatch):
    traversed_rows = []
    original_fn = extra_trees._candidate_values
    monkeypatch.setattr(
        extra_trees,
        "_candidate_values",
        lambda *args: traversed_rows.extend(args[-1]) or original_fn(*args),
    )
    batch = pa.record_batch({"inputs": [[float(value)] for value in range(100)]})
    known_ranges = np.array([1.0, -97.0]).reshape(2, 1, 1, 1)

    assert extra_trees._update_candidate_ranges(
        [], np.zeros((1, 1, 1), int), known_ranges, 1, batch
    ).ravel().tolist() == [0, -99]
    assert np.ravel(traversed_rows).tolist() == [0, 98, 99]
