"""Tests that dense and sparse feature vectors encode the same values."""

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector

from afterward.learning.steps import Design


@pytest.mark.parametrize(("levels", "kind"), [(3, DenseVector), (100, SparseVector)])
def test_vector_is_sparse_only_for_high_cardinality_features(spark, levels, kind):
    df = spark.range(4).selectExpr(
        "id", "element_at(array('2', '0', 'unseen', NULL), int(id) + 1) AS text"
    )
    design = Design([], ["id"], [("text", str(level)) for level in range(levels)])
    for row in design.encode(df).collect():
        assert isinstance(row.features, kind)
        assert row.features.toArray().tolist() == [
            row.id,
            *(row.text == str(level) for level in range(levels)),
        ]
