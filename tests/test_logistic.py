"""Logistic models converge to the optimum of their objective regardless of the fitting method."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from afterward.learning import logistic
from afterward.learning.designs import build_basic_design
from afterward.learning.logistic import ModelVariant, fit_variants
from afterward.learning.steps import predict
from afterward.learning.training_set import TrainingSet
from afterward.operators import encounters
from afterward.plans import scoring, study, training
from afterward.plans.preparation import stratified_split
from afterward.sources.store import Outputs, load_model
from afterward.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    append_input_file,
    objective,
    fit_reference_logistic,
    pairwise_auc,
    predict_probabilities,
    run_sql,
    run_named_query,
    to_pandas,
)


def load_complete_encounters(data_dir):
    """Return the encoded features and labels of encounters with no missing values."""
    pdf = (
        run_sql(data_dir, "FROM encounters WHERE readmitted IN (0, 1)")
        .to_pandas()
        .set_index("patient_id")
    )
    pdf = pdf.assign(
        gender=pdf.gender.str.strip().str.lower().map({"male": 0, "female": 1})
    ).dropna()
    return (
        pd.get_dummies(pdf.drop(columns="readmitted"), drop_first=True).astype(float),
        pdf.readmitted,
    )


@pytest.fixture(scope="module")
def flat(medium_dir):
    return load_complete_encounters(medium_dir)


@pytest.fixture(scope="module")
def cohort(medium_dir):
    """Return the cohort's standardised features and its labels."""
    pdf = (
        run_named_query(medium_dir, "impute_and_encode")
        .to_pandas()
        .drop(columns=["patient_id", "diabetesmed"])
    )
    labels = pdf.pop("readmitted_30_days")
    return (pdf - pdf.mean()) / pdf.std(ddof=0), labels


def test_coefficients_and_objective(spark, medium_dir, flat):
    features, labels = flat
    result = to_pandas(training.logistic_coefficients(spark, medium_dir)).set_index(
        "feature"
    )

    assert (result.row_count == len(features)).all()
    np.testing.assert_allclose(
        result.objective, objective(features, labels, result.coefficient), rtol=1e-12
    )
    np.testing.assert_allclose(
        result.objective,
        objective(features, labels, fit_reference_logistic(features, labels)),
        rtol=1e-9,
    )


def test_fit_is_optimal_with_extreme_values_and_malformed_categories(
    spark, awkward_dir
):
    features, labels = load_complete_encounters(awkward_dir)
    weights = (
        to_pandas(training.logistic_coefficients(spark, awkward_dir))
        .set_index("feature")
        .coefficient
    )
    perturbations = [
        step * (weights.index == name)
        for name in weights.index
        for step in (-1e-3, -1e-10, 1e-10, 1e-3)
    ]

    assert features.abs().max(axis=None) > 1e9
    min_perturbed_objective = min(
        objective(features, labels, weights + delta) for delta in perturbations
    )
    assert min_perturbed_objective > objective(features, labels, weights) - 1e-8


def test_trained_model_predictions_metrics_and_form_scoring(
    spark, medium_dir, flat, tmp_path
):
    features, labels = flat
    outputs = Outputs(spark, str(tmp_path))
    scored = to_pandas(
        training.train_logistic_model(spark, medium_dir, outputs.location)
    ).set_index("patient_id")
    scored = scored.loc[features.index]
    is_train = scored.split == "train"
    test_pdf = scored[scored.split == "test"]

    expected = predict_probabilities(
        features, fit_reference_logistic(features[is_train], labels[is_train])
    )
    np.testing.assert_allclose(scored.probability, expected, atol=1e-3)
    assert (
        scored.prediction == (scored.probability >= 0.5)
    ).all() and not scored.flipped.any()
    auc = pairwise_auc(test_pdf.readmitted, test_pdf.probability)
    curve = to_pandas(outputs.table("roc_curve").read()).sort_values("point")
    assert auc >= 0.68
    assert outputs.table("test_auc").read().first().auc == pytest.approx(auc)
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(auc)
    accuracy = (test_pdf.prediction == test_pdf.readmitted).mean()
    assert outputs.table("confusion_matrix").read().first().accuracy == pytest.approx(
        accuracy
    )

    forms = to_pandas(
        scoring.score_forms_with_trained_model(spark, medium_dir, outputs.location)
    )
    assert len(forms) == read_table(spark, medium_dir, "form_requests").count()
    assert forms.probability.between(0, 1).all() and set(forms.risk) == {"High", "Low"}


def test_forms_built_from_holdout_encounters_meet_auc_threshold(
    spark, medium_dir, tmp_path
):
    train = run_sql(medium_dir, "FROM encounters WHERE patient_id % 4 > 0")
    holdout = run_sql(
        medium_dir,
        "FROM encounters WHERE patient_id % 4 = 0 AND readmitted IS NOT NULL",
    )
    append_input_file(tmp_path, "encounters", train)
    append_input_file(
        tmp_path,
        "form_requests",
        holdout.rename_columns({"patient_id": "request_id"}).drop_columns("readmitted"),
    )

    scored = to_pandas(scoring.train_and_score_forms(spark, str(tmp_path))).set_index(
        "request_id"
    )
    assert (
        pairwise_auc(
            holdout["readmitted"], scored.probability[holdout["patient_id"].to_pylist()]
        )
        >= 0.70
    )


def test_predictions_are_flipped_when_worse_than_chance_on_test_split(
    spark, small_dir, tmp_path
):
    template = run_sql(
        small_dir, "FROM encounters WHERE COLUMNS(*) IS NOT NULL AND gender = 'Male'"
    ).to_pylist()[0]
    rows = [template | {"patient_id": key, "readmitted": key % 2} for key in range(100)]
    append_input_file(
        tmp_path / "plain", "encounters", make_arrow_table("encounters", rows)
    )
    split_by_patient = dict(
        stratified_split(spark, str(tmp_path / "plain"))
        .select("patient_id", "split")
        .collect()
    )
    # Age correlates positively with the label in the training split and negatively in the test split.
    for row in rows:
        row["age"] = (
            70
            if row["readmitted"] == (split_by_patient[row["patient_id"]] == "train")
            else 60
        )
    append_input_file(tmp_path, "encounters", make_arrow_table("encounters", rows))

    test_pdf = to_pandas(training.train_logistic_model(spark, str(tmp_path))).query(
        "split == 'test'"
    )
    assert test_pdf.flipped.all() and (test_pdf.prediction == test_pdf.readmitted).all()


def test_training_requires_both_classes(spark, small_dir, tmp_path):
    append_input_file(
        tmp_path,
        "encounters",
        run_sql(small_dir, "FROM encounters WHERE readmitted = 0"),
    )
    with pytest.raises(ValueError, match="both classes"):
        training.logistic_coefficients(spark, str(tmp_path))


def test_shared_scan_fits_match_mllib(spark, small_dir, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_SUMS_PER_SCAN", 1)
    df = encounters.filter_complete_cases(read_table(spark, small_dir, "encounters"))
    training_set = TrainingSet.of(df, build_basic_design(df), "readmitted")
    variants = [ModelVariant(0.1, "l1"), ModelVariant(10, "l2")]
    for variant, weights in zip(variants, fit_variants(training_set, variants)):
        reg_params = {
            "regParam": 1 / (variant.c * training_set.size),
            "elasticNetParam": float(variant.penalty == "l1"),
        }
        model = LogisticRegression(**reg_params, standardization=False, tol=1e-10).fit(
            training_set.vectors
        )
        np.testing.assert_allclose(
            weights, [*model.coefficients.toArray(), model.intercept], atol=2e-3
        )


def test_cross_validation_out_of_fold_predictions_match_reference(
    spark, medium_dir, flat, tmp_path
):
    features, labels = flat
    predictions = training.cross_validation(spark, medium_dir, str(tmp_path))
    scored = to_pandas(predictions).set_index("patient_id").loc[features.index]
    auc_by_fold = dict(
        Outputs(spark, str(tmp_path))
        .table("fold_metrics")
        .read()
        .select("fold", "auc")
        .collect()
    )

    for fold in range(10):
        held_out = scored.fold == fold
        expected = predict_probabilities(
            features[held_out],
            fit_reference_logistic(features[~held_out], labels[~held_out]),
        )
        np.testing.assert_allclose(scored.probability[held_out], expected, atol=1e-7)
        assert auc_by_fold[fold] == pytest.approx(
            pairwise_auc(labels[held_out], scored.probability[held_out])
        )
    assert auc_by_fold.pop(None) == pytest.approx(np.mean(list(auc_by_fold.values())))
    assert pairwise_auc(labels, scored.probability) >= 0.70


def test_grid_search_saves_best_model(spark, medium_dir, flat, tmp_path):
    grid = to_pandas(training.logistic_grid_search(spark, medium_dir, str(tmp_path)))
    (best,) = grid[grid.is_best].itertuples()
    model = load_model(spark, str(tmp_path / "model"))
    scored = to_pandas(
        predict(
            model,
            encounters.filter_complete_cases(
                read_table(spark, medium_dir, "encounters")
            ),
            ["readmitted"],
        )
    )

    assert (
        np.stack(grid.fold_aucs).shape == (6, 5)
        and best.mean_auc == grid.mean_auc.max()
    )
    features, labels = flat
    weights = pd.Series(model.stages[-1].weights, [*features, "intercept"])
    neg_gradient = (
        float(best.c)
        * features.age
        @ (labels - predict_probabilities(features, weights))
    )
    assert neg_gradient == pytest.approx(
        1 if best.penalty == "l1" else weights.age, abs=1e-4
    )
    np.testing.assert_allclose(
        grid.mean_auc, pairwise_auc(scored.readmitted, scored.probability), atol=0.02
    )


def test_recursive_elimination_drops_weakest_feature_each_iteration(
    spark, medium_dir, cohort
):
    features, labels = cohort
    expected = dict.fromkeys(features, 1)
    while features.shape[1] > 13:
        weakest_feature = (
            fit_reference_logistic(features, labels).drop("intercept").abs().idxmin()
        )
        expected[weakest_feature] = features.shape[1] - 12
        features = features.drop(columns=weakest_feature)

    result = study.recursive_elimination(spark, medium_dir, keep=13).collect()
    assert sorted(result) == sorted(
        (name, ranking == 1, ranking) for name, ranking in expected.items()
    )


def test_l1_path_satisfies_optimality_conditions(spark, medium_dir, cohort):
    features, labels = cohort
    path = (
        to_pandas(study.l1_selection_path(spark, medium_dir))
        .set_index("feature")
        .groupby("c")
    )
    assert (
        path.selected.sum().is_monotonic_increasing
        and path.selected.sum().iloc[0] < features.shape[1]
    )

    for c, model in path:
        weights = pd.concat([model.coefficient, pd.Series({"intercept": 0.0})])
        for _ in range(200):
            weights.intercept += (
                4 * (labels - predict_probabilities(features, weights)).mean()
            )
        neg_gradient = (
            float(c) * features.T @ (labels - predict_probabilities(features, weights))
        )[model.index]
        np.testing.assert_allclose(
            neg_gradient[model.selected],
            np.sign(model.coefficient[model.selected]),
            atol=1e-3,
        )
        assert (neg_gradient[~model.selected].abs() <= 1).all()
        assert (model.selected_count == model.selected.sum()).all()
