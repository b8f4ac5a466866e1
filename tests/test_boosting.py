"""Tests that gradient-boosted trees trained with block-wise aggregation match MLlib's."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from afterward.learning import boosting, classifiers
from afterward.learning.steps import Design, predict
from afterward.learning.training_set import TrainingSet
from afterward.sources.store import load_model, save_model
from tests.support import to_pandas

COLUMNS = (
    "id",
    "if(id = 0, 1e12, hash(id, 1) / 1e9) AS measure",
    "pmod(hash(id, 2), 9) - 3 AS small",
    "pmod(hash(id, 3), 2) AS flag",
    "7 AS constant",
    "if(id % 50 = 0, NULL, string(pmod(hash(id, 4), 4))) AS text",
    "int(measure * small - 2 * flag + 3 * int(text <=> '2') + pmod(hash(id, 5), 20) > 14) AS label",
)


def make_design(num_levels: int) -> Design:
    return Design(
        [],
        ["measure", "small", "flag", "constant"],
        [("text", str(level)) for level in range(1, num_levels)],
    )


@pytest.mark.parametrize(("size", "levels"), [(6_000, 300), (30_000, 4)])
def test_model_matches_mllib_regardless_of_partitioning(
    spark, monkeypatch, tmp_path, size, levels
):
    df = spark.range(size).selectExpr(*COLUMNS)
    design = make_design(levels)
    training = TrainingSet.of(df, design, "label")
    params = {"trees": 4, "max_depth": 3, "min_leaf_rows": 40}
    expected = classifiers.fit_boosted_trees(training, **params)
    monkeypatch.setattr(boosting, "MIN_ROWS", 0)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    actual = classifiers.fit_boosted_trees(
        replace(training, rows=training.rows.repartition(5, "label")), **params
    )
    save_model(spark, design.then(actual), str(tmp_path))

    models = (load_model(spark, str(tmp_path)), design.then(expected))
    np.testing.assert_allclose(
        *(to_pandas(predict(model, df, [])) for model in models), atol=1e-9
    )
    np.testing.assert_allclose(
        *map(classifiers.importances, (actual, expected)), atol=1e-9
    )
    stages = [
        dict(classifiers.staged_scores(model, design.encode(df), [2]))
        for model in (actual, expected)
    ]
    np.testing.assert_allclose(*(to_pandas(scores[2]) for scores in stages), atol=1e-9)


def test_large_input_uses_block_aggregation_and_does_not_split_pure_nodes(
    spark, monkeypatch
):
    df = spark.range(boosting.MIN_ROWS).selectExpr(
        *COLUMNS[:-1], "int(small > 2) AS label"
    )
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows were visited one by one")
    )
    design = make_design(4)
    model = classifiers.fit_boosted_trees(TrainingSet.of(df, design, "label"), trees=2)

    assert model.totalNumNodes == 6
    assert (
        predict(design.then(model), df, ["label"])
        .where("label != int(probability > 0.5)")
        .isEmpty()
    )
