"""Tests that tree attributions match brute-force Shapley values."""

import math
from itertools import product

import numpy as np
from pyspark.ml.functions import vector_to_array

from afterward.learning import classifiers, shapley
from afterward.learning.steps import Design
from afterward.learning.training_set import TrainingSet
from afterward.plans import training
from afterward.sources.tables import create_small_dataframe
from tests.support import run_sql, to_pandas

FEATURE_NAMES = ["a", "b", "c", "d", "raises", "lowers", "unused"]


def test_attributions_match_brute_force_shapley_values(spark):
    rng = np.random.default_rng(0)
    matrix = np.column_stack(
        [rng.integers(6, size=(400, 4)), rng.integers(2, size=(400, 2)), np.ones(400)]
    )
    risks = (
        matrix[:, 0] * matrix[:, 1]
        + 3 * (matrix[:, 2] % 2)
        + 4 * (matrix[:, 4] - matrix[:, 5])
    )
    labels = (risks + rng.normal(0, 2, 400) > 8).astype(int)
    design = Design([], FEATURE_NAMES)

    def make_df(samples, labels):
        rows = [
            (row_id, *sample, label)
            for row_id, (sample, label) in enumerate(zip(samples, labels))
        ]
        return create_small_dataframe(
            spark, rows, f"id int, {' double, '.join(FEATURE_NAMES)} double, label int"
        )

    model = classifiers.fit_boosted_trees(
        TrainingSet.of(make_df(matrix, labels), design, "label"), trees=4, max_depth=5
    )
    samples, background = matrix[:12], matrix[12:21]
    actual = to_pandas(
        shapley.attributions(
            model,
            design.encode(make_df(samples, labels)),
            "id",
            FEATURE_NAMES,
            background,
        )
    )

    coalitions = np.array(list(product([False, True], repeat=len(FEATURE_NAMES))))
    masked_samples = np.where(
        coalitions[None, :, None], samples[:, None, None], background[None, None]
    ).reshape(-1, len(FEATURE_NAMES))
    scored_df = (
        design.then(model)
        .transform(make_df(masked_samples, [0] * len(masked_samples)))
        .orderBy("id")
    )
    probabilities = to_pandas(
        scored_df.select(vector_to_array(scored_df.class_probabilities)[1])
    ).to_numpy()
    coalition_values = (
        np.log(probabilities / (1 - probabilities))
        .reshape(len(samples), len(coalitions), -1)
        .mean(axis=-1)
    )

    attributions = actual.pivot(index="id", columns="feature", values="attribution")
    for has_feature, name in zip(coalitions.T, FEATURE_NAMES):
        weights = [
            1 / (len(FEATURE_NAMES) * math.comb(len(FEATURE_NAMES) - 1, size))
            for size in coalitions[~has_feature].sum(axis=1)
        ]
        np.testing.assert_allclose(
            attributions[name],
            (coalition_values[:, has_feature] - coalition_values[:, ~has_feature])
            @ weights,
            atol=1e-9,
        )
    np.testing.assert_allclose(
        actual.groupby("id").margin.first(), coalition_values[:, -1], atol=1e-9
    )
    np.testing.assert_allclose(actual.base_value, coalition_values[0, 0], atol=1e-9)
    assert (attributions.unused == 0).all()


def test_attributions_cover_test_set_and_are_additive(spark, awkward_dir):
    result = to_pandas(training.shapley_attributions(spark, awkward_dir, trees=3))
    labelled_count = run_sql(
        awkward_dir, "FROM encounters WHERE readmitted IN (0, 1)"
    ).num_rows
    attributions = result.pivot(
        index="patient_id", columns="feature", values="attribution"
    )

    assert len(attributions) == math.ceil(
        labelled_count / 5
    ) and attributions.notna().all(axis=None)
    assert {"race_Asian", "race_asian"} <= set(attributions)
    (base_value,) = result.base_value.unique()
    margins = result.groupby("patient_id").margin.first()
    np.testing.assert_allclose(
        attributions.sum(axis=1) + base_value, margins, atol=1e-9
    )


def test_leaf_condition_masks_with_shared_split_thresholds():
    lower_bounds = np.array([[-np.inf, -np.inf], [1.5, 0.5]])
    upper_bounds = np.array([[1.5, np.inf], [np.inf, np.inf]])
    tree = shapley.TreeLeaves(
        np.array([1.0, 2.0]), np.array([[0, 0], [0, 1]]), lower_bounds, upper_bounds
    )
    samples = np.array([[1.5, 1], [2, 0], [2, 1]])
    assert [
        masks.tolist() for masks in shapley._iter_condition_masks([tree, tree], samples)
    ] == [[[3, 2, 2], [2, 1, 3]]] * 2
