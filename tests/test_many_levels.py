"""High-cardinality categorical columns are fully one-hot encoded, and models and scores stay exact."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from afterward.learning.designs import build_basic_design
from afterward.learning.logistic import ModelVariant, fit_variants
from afterward.learning.training_set import TrainingSet
from afterward.operators.encounters import ONE_HOT_FIELDS, BASE_FEATURES
from afterward.plans import study, training
from afterward.sources.store import Outputs, load_model
from afterward.sources.tables import read_table
from tests.support import append_input_file, run_sql, to_pandas

NUM_LEVELS = 5_000


@pytest.fixture(scope="module")
def wide_dir(medium_dir, tmp_path_factory) -> str:
    """Write complete encounters with thousands of synthetic races and hundreds of insulin levels (five high-risk)."""
    valid_filter = "COLUMNS(*) IS NOT NULL AND gender = 'Female' AND age BETWEEN 1 AND 100 AND time_in_hospital > 0"
    table = pa.concat_tables(
        [
            run_sql(
                medium_dir,
                f"FROM encounters WHERE readmitted IN (0, 1) AND {valid_filter}",
            )
        ]
        * 2
    )
    overrides = {
        "patient_id": list(range(len(table))),
        "race": [f"r{key % NUM_LEVELS}" for key in range(len(table))],
        "insulin": [
            f"i{key % (250 - 245 * label)}"
            for key, label in enumerate(table["readmitted"].to_pylist())
        ],
    }
    data_dir = tmp_path_factory.mktemp("wide")
    append_input_file(
        data_dir,
        "encounters",
        pa.table(
            {name: overrides.get(name, table[name]) for name in table.column_names}
        ),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def rows(wide_dir) -> pd.DataFrame:
    return (
        run_sql(wide_dir, "FROM encounters")
        .to_pandas()
        .assign(gender=1.0)
        .set_index("patient_id")
    )


def predict_probabilities(pdf: pd.DataFrame, weights: pd.Series) -> pd.Series:
    one_hot_margin = sum(
        (f"{name}_" + pdf[name]).map(weights).fillna(0) for name in ONE_HOT_FIELDS
    )
    return 1 / (
        1
        + np.exp(
            -(
                pdf[list(BASE_FEATURES)] @ weights[list(BASE_FEATURES)]
                + one_hot_margin
                + weights.intercept
            )
        )
    )


def negative_gradient(pdf: pd.DataFrame, weights: pd.Series) -> pd.Series:
    """Return the negative gradient of the summed log loss."""
    residuals = pdf.readmitted - predict_probabilities(pdf, weights)
    one_hot_terms = [
        residuals.groupby(f"{name}_" + pdf[name]).sum() for name in ONE_HOT_FIELDS
    ]
    numeric_terms = residuals @ pdf[list(BASE_FEATURES)].assign(intercept=1)
    return pd.concat([numeric_terms, *one_hot_terms]).reindex(
        weights.index, fill_value=0
    )


def test_l2_fit_satisfies_optimality_conditions(spark, wide_dir, rows):
    weights = (
        to_pandas(training.logistic_coefficients(spark, wide_dir))
        .set_index("feature")
        .coefficient
    )
    assert weights.index.str.startswith("race_").sum() == NUM_LEVELS - 1
    np.testing.assert_allclose(
        negative_gradient(rows, weights),
        weights * (weights.index != "intercept"),
        atol=1e-5,
    )


def test_l1_fit_satisfies_optimality_conditions(spark, wide_dir, rows):
    df = read_table(spark, wide_dir, "encounters")
    training_set = TrainingSet.of(df, build_basic_design(df), "readmitted")
    weights = pd.Series(
        fit_variants(training_set, [ModelVariant(1.0, "l1")])[0],
        [*training_set.names, "intercept"],
    )
    neg_gradient = negative_gradient(rows, weights).drop("intercept")
    is_nonzero = weights.drop("intercept") != 0

    assert (
        20 < is_nonzero.sum() < NUM_LEVELS / 2
        and (neg_gradient[~is_nonzero].abs() <= 1 + 1e-5).all()
    )
    np.testing.assert_allclose(
        neg_gradient[is_nonzero],
        np.sign(weights.drop("intercept")[is_nonzero]),
        atol=1e-4,
    )


def test_reloaded_model_preserves_all_levels(spark, wide_dir, rows, tmp_path):
    scored = to_pandas(
        training.train_logistic_model(spark, wide_dir, str(tmp_path)).orderBy(
            "patient_id"
        )
    )
    feature_names = build_basic_design(read_table(spark, wide_dir, "encounters")).names
    weights = pd.Series(
        load_model(spark, str(tmp_path / "model")).stages[-1].weights,
        [*feature_names, "intercept"],
    )

    np.testing.assert_allclose(scored.probability, predict_probabilities(rows, weights))
    neg_gradient = negative_gradient(rows[scored.split == "train"], weights)
    np.testing.assert_allclose(
        neg_gradient, weights * (weights.index != "intercept"), atol=1e-5
    )


def test_select_k_best_scores_all_indicators_and_writes_top_features(
    spark, wide_dir, rows, tmp_path
):
    scores = to_pandas(study.select_k_best(spark, wide_dir, str(tmp_path))).set_index(
        ["method", "feature"]
    )
    assert scores.loc["chi2"].index.str.startswith("race_").sum() == NUM_LEVELS - 1
    for level in ("r1", "r77", "r4999"):
        r_squared = rows.readmitted.corr(rows.race == level) ** 2
        assert scores.score["chi2", f"race_{level}"] == pytest.approx(
            len(rows) * r_squared
        )
        assert scores.score["f_score", f"race_{level}"] == pytest.approx(
            (len(rows) - 2) * r_squared / (1 - r_squared)
        )

    selected_rows = (
        Outputs(spark, str(tmp_path))
        .table("selected_rows")
        .read()
        .toArrow()
        .sort_by("patient_id")
    )
    features = pd.DataFrame(map(dict, selected_rows["features"].to_pylist()))
    assert (
        set(features) == set(scores.loc["mutual_info"].query("selected").index)
        and len(features.columns) == 20
    )
    level = next(name for name in features if name.startswith("insulin_"))
    assert (features.age == rows.age).all() and (
        features[level] == ("insulin_" + rows.insulin == level)
    ).all()


def test_boosted_tree_shapley_values_sum_to_margin_on_sparse_features(
    spark, wide_dir, tmp_path
):
    append_input_file(
        tmp_path,
        "encounters",
        run_sql(wide_dir, "FROM encounters WHERE patient_id < 1300"),
    )
    result = to_pandas(training.shapley_attributions(spark, str(tmp_path), trees=2))
    by_patient = result.groupby("patient_id")

    assert (
        result.feature.nunique()
        == by_patient.size().min()
        == by_patient.size().max()
        > 1500
    )
    np.testing.assert_allclose(
        by_patient.attribution.sum() + result.base_value[0],
        by_patient.margin.first(),
        atol=1e-9,
    )
