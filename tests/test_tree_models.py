"""Tests that tree models detect signal in synthetic and sample data, evaluated on held-out rows."""

import json
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from afterward.learning import classifiers, tuning
from afterward.learning.extra_trees import extra_trees_importances
from afterward.learning.isolation import IsolationForest, with_anomaly_scores
from afterward.learning.selection import compare_importances
from afterward.learning.steps import Design, predict
from afterward.learning.training_set import TrainingSet
from afterward.operators.feature_table import FEATURE_GROUPS
from afterward.plans import cleaning, study, training
from afterward.sources.schemas import MEASURES
from afterward.sources.store import Outputs, load_model
from afterward.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    run_sql,
    run_named_query,
    to_pandas,
)


def test_extra_trees_detect_synthetic_interaction_despite_outlier(spark):
    df = spark.range(3000).selectExpr(
        "if(id = 0, 1e12, pmod(hash(id, 1), 10)) AS a",
        "pmod(hash(id, 2), 2) AS b",
        "pmod(hash(id, 3), 10) AS noise",
        "7 AS constant",
        "int((a > 4) != (b = 1)) AS label",
    )
    training_set = TrainingSet.of(
        df, Design([], ["a", "b", "noise", "constant"]), "label"
    )
    a, b, noise, constant = importances = extra_trees_importances(
        training_set, trees=30, max_depth=5
    )

    assert (
        min(a, b) > 3 * noise
        and constant == 0
        and importances.sum() == pytest.approx(1)
    )
    single_partition_set = replace(training_set, rows=training_set.rows.coalesce(1))
    np.testing.assert_array_equal(
        extra_trees_importances(single_partition_set, trees=30, max_depth=5),
        importances,
    )


@pytest.mark.parametrize(
    "design", [Design([], ["noise", "flag"]), Design([], ["noise"], [("text", "1")])]
)
def test_random_forest_detects_rare_perfect_predictor(spark, design):
    columns = (
        "pmod(hash(id), 9) AS noise",
        "int(id < 10) AS label",
        "label AS flag",
        "string(label) AS text",
    )
    training_set = TrainingSet.of(
        spark.range(200_000).selectExpr(*columns), design, "label"
    )
    _, rare_importance = classifiers.importances(
        classifiers.fit_random_forest(training_set, trees=10, max_depth=3)
    )
    assert rare_importance > 0.99


def test_random_forest_predicts_in_session_with_observed_metrics(spark):
    df = spark.range(200).selectExpr("id", "int(id >= 150) AS label")
    design = Design([], ["id"])
    df.observe(Observation(), F.count("id")).collect()
    forest = classifiers.fit_random_forest(
        TrainingSet.of(df, design, "label"), trees=2, max_depth=2
    )
    predictions = to_pandas(predict(design.then(forest), df, ["label"]))
    assert pairwise_auc(predictions.label, predictions.probability) > 0.95


def test_min_node_sizes_and_seed_affect_forest_on_large_dataset(spark):
    df = spark.range(60_000).selectExpr(
        *(f"hash(id, {n}) AS x{n}" for n in range(3)), "int(id % 5 = 0) AS label"
    )
    training_set = TrainingSet.of(df, Design([], df.columns[:3]), "label")

    def fit_and_count_nodes(min_leaf_rows: int, min_split_rows: int, seed: int) -> int:
        settings = {
            "trees": 2,
            "max_depth": 9,
            "min_leaf_rows": min_leaf_rows,
            "min_split_rows": min_split_rows,
        }
        return (
            tuning.Candidate("random_forest", settings)
            .fit(training_set, seed)
            .totalNumNodes
        )

    assert (
        fit_and_count_nodes(4, 10, seed=1)
        < fit_and_count_nodes(1, 2, seed=1)
        != fit_and_count_nodes(1, 2, seed=2)
    )


def test_importances_are_ranked_and_independent_of_parallelism(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    jobs = (study.forest_importance, study.extra_trees_importance)
    rf_result, et_result = (
        to_pandas(job(spark, medium_dir, max_depth=3)).set_index("feature")
        for job in jobs
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    comparison = to_pandas(
        study.importance_comparison(spark, medium_dir, max_depth=3)
    ).set_index("feature")

    np.testing.assert_allclose(
        comparison.importance_rf[rf_result.index], rf_result.importance, rtol=1e-9
    )
    np.testing.assert_allclose(
        comparison.importance_et[et_result.index], et_result.importance, rtol=1e-9
    )
    for result, score_col in (
        (rf_result, "importance"),
        (et_result, "importance"),
        (comparison, "avg_importance"),
    ):
        sorted_result = result.sort_values(
            [score_col, "feature"], ascending=[False, True]
        )
        assert sorted_result["rank"].tolist() == list(range(1, len(result) + 1))


def test_feature_analysis_returns_one_row_per_non_constant_feature(
    spark, medium_dir, tmp_path
):
    summary_df = study.analyze_features(spark, medium_dir, str(tmp_path))
    assert_same_rows(
        summary_df.select("feature", "mi_score"),
        run_named_query(medium_dir, "mutual_information"),
    )

    summary = to_pandas(summary_df).set_index("feature")
    assert (
        summary.p_value.notna().all()
        and (summary.f_score.notna() == (summary.kind == "numeric")).all()
    )
    assert sorted(summary.rfe_ranking) == [1] * 15 + [2, 3]
    assert summary.l1_selected.num_medications and not summary.l1_selected.gender
    for importances in (summary.importance_rf, summary.importance_et):
        assert importances.sum() == pytest.approx(1) and (importances >= 0).all()
        assert (
            importances[["num_medications", "length_of_stay", "number_inpatient"]]
            > importances.gender
        ).all()
    assert (
        Outputs(spark, str(tmp_path)).table("importances").read().first().correlation
        > 0
    )


def test_compare_importances_computes_rank_correlation_and_histogram_columns(spark):
    rf_importances = np.array([0.5, 0.25, 0.25, 0.0])
    et_importances = np.array([0.25, 0.5, 0.125, 0.125])
    comparison = to_pandas(
        compare_importances(spark, ["z", "y", "x", "w"], rf_importances, et_importances)
    )
    assert comparison[
        ["feature", "rank", "histogram_bin", "bin_count"]
    ].values.tolist() == [
        ["y", 1, 11, 2],
        ["z", 2, 20, 1],
        ["x", 3, 11, 2],
        ["w", 4, 1, 1],
    ]
    assert comparison.correlation[0] == pytest.approx(
        comparison.importance_rf.corr(comparison.importance_et)
    )
    zero_variance_row = compare_importances(
        spark, ["a", "b"], np.array([0.5, 0.5]), np.array([1.0, 0.0])
    ).first()
    assert (
        zero_variance_row.correlation,
        zero_variance_row.histogram_bin,
        zero_variance_row.bin_count,
    ) == (None, 1, 2)


def test_group_importances_cover_every_feature_once(spark, awkward_dir):
    groups = to_pandas(study.feature_group_importance(spark, awkward_dir)).set_index(
        "feature_group"
    )
    group_sizes = {name: len(features) for name, features in FEATURE_GROUPS.items()}
    assert groups.feature_count.to_dict() == {**group_sizes, "ungrouped": 14}
    # A column that leaked the label would account for most of the importance.
    assert (
        groups.importance.sum() == pytest.approx(1)
        and groups.importance.between(0, 0.4).all()
    )


def test_boosted_model_scores_all_labelled_rows_and_upweights_minority_class(
    spark, medium_dir, tmp_path
):
    predictions = to_pandas(
        training.train_boosted_model(spark, medium_dir, str(tmp_path), trees=6)
    ).set_index("patient_id")
    test_predictions = predictions[predictions.split == "test"]

    assert (
        len(predictions)
        == run_sql(medium_dir, "FROM encounters WHERE readmitted IN (0, 1)").num_rows
    )
    assert (
        pairwise_auc(test_predictions.readmitted, test_predictions.probability) >= 0.60
    )
    assert predictions.probability.mean() > predictions.readmitted.mean()
    outputs = Outputs(spark, str(tmp_path))
    accuracy = (test_predictions.prediction == test_predictions.readmitted).mean()
    assert outputs.table("test_accuracy").read().first().accuracy == pytest.approx(
        accuracy
    )
    assert to_pandas(outputs.table("class_balance").read()).row_count.sum() == len(
        predictions
    )
    explanations = to_pandas(outputs.table("attributions").read())
    mean_abs_attributions = (
        explanations.attribution.abs().groupby(explanations.feature).mean()
    )
    assert dict(outputs.table("attribution_ranking").read().collect()) == pytest.approx(
        mean_abs_attributions.to_dict()
    )
    # The predictions come from the reloaded model and the margins from the in-memory model.
    margins = explanations.groupby("patient_id").margin.first()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-margins[test_predictions.index])), test_predictions.probability
    )

    feature_values = (
        run_sql(medium_dir, "FROM encounters")
        .to_pandas()
        .set_index("patient_id")[["age", "num_medications"]]
    )
    attributions = explanations.pivot(
        index="patient_id", columns="feature", values="attribution"
    )
    assert (attributions[list(feature_values)].corrwith(feature_values) > 0).all()


def test_compare_models_uses_same_split_and_saves_best_model(
    spark, medium_dir, tmp_path
):
    comparison = training.compare_models(
        spark, medium_dir, str(tmp_path), trees=6
    ).collect()
    predictions_by_model = to_pandas(
        Outputs(spark, str(tmp_path)).table("test_predictions").read()
    ).groupby("model")

    assert [row.model for row in comparison] == [
        "boosted_trees",
        "logistic",
        "random_forest",
    ]
    for metrics in comparison:
        predictions = predictions_by_model.get_group(metrics.model)
        y_true = predictions.readmitted == 1
        y_pred = predictions.probability >= 0.5
        true_positives = (y_true & y_pred).sum()
        assert (
            metrics.test_rows
            == len(predictions)
            == -(-(metrics.train_rows + len(predictions)) // 5)
        )
        assert (
            metrics.auc == pytest.approx(pairwise_auc(y_true, predictions.probability))
            and metrics.auc >= 0.60
        )
        true_class_probabilities = np.where(
            y_true, predictions.probability, 1 - predictions.probability
        )
        assert metrics.log_loss == pytest.approx(
            -np.log(true_class_probabilities).mean()
        )
        assert (metrics.precision, metrics.recall) == pytest.approx(
            (true_positives / y_pred.sum(), true_positives / y_true.sum())
        )

    (best,) = [row for row in comparison if row.is_best]
    assert best.auc == max(row.auc for row in comparison)
    model = load_model(spark, str(tmp_path / "model"))
    rescored_df = predict(
        model, read_table(spark, medium_dir, "encounters"), ["patient_id"]
    )
    joined = predictions_by_model.get_group(best.model).merge(
        to_pandas(rescored_df), on="patient_id"
    )
    np.testing.assert_allclose(joined.probability_x, joined.probability_y)


def test_sampled_candidates_are_distinct_deterministic_and_balanced_across_families():
    candidates = tuning.sample_candidates(tuning.TREE_GRIDS, 50)
    assert len(tuning.grid(tuning.TREE_GRIDS)) == 81 + 243
    assert len(
        {repr(candidate) for candidate in candidates}
    ) == 50 and candidates == tuning.sample_candidates(tuning.TREE_GRIDS, 50)
    assert sum(candidate.family == "random_forest" for candidate in candidates) == 25
    assert (
        len(tuning.sample_candidates({**tuning.TREE_GRIDS, **tuning.LOGISTIC_GRID}, 50))
        == 50
    )


def test_models_fit_with_grid_boundary_values(spark):
    df = spark.range(200).selectExpr("id", "id % 7 AS other", "int(id >= 150) AS label")
    design = Design([], ["id", "other"])
    training_set = TrainingSet.of(df, design, "label")
    for (family, param_grid), boundary_index in product(
        tuning.TREE_GRIDS.items(), (0, -1)
    ):
        settings = {
            name: values[boundary_index] for name, values in param_grid.items()
        } | {"trees": 3}
        predictions = to_pandas(
            predict(
                design.then(tuning.Candidate(family, settings).fit(training_set)),
                df,
                ["label"],
            )
        )
        assert pairwise_auc(predictions.label, predictions.probability) > 0.95


def test_ensembles_differing_only_in_tree_count_reuse_fitted_model(spark, monkeypatch):
    columns = (
        "pmod(hash(id, 1), 20) AS a",
        "pmod(hash(id, 2), 20) AS b",
        "int(id % 2) AS fold",
    )
    df = spark.range(800).selectExpr(
        *columns, "int(a + b + pmod(hash(id, 3), 30) > 40) AS label"
    )
    design = Design([], ["a", "b"])
    training_set = TrainingSet.of(df, design, "label", keep=["fold"])
    forest_grid = {
        "trees": [1, 3, 4],
        "max_depth": [2],
        "min_leaf_rows": [4],
        "min_split_rows": [2, 5],
    }
    candidates = tuning.grid(
        {
            "boosted_trees": {"trees": [1, 3, 4], "max_depth": [2]},
            "random_forest": forest_grid,
        }
    )
    fitted_models = []
    original_fit = tuning.Candidate.fit
    monkeypatch.setattr(
        tuning.Candidate,
        "fit",
        lambda *args: fitted_models.append(model := original_fit(*args)) or model,
    )
    monkeypatch.setattr(classifiers, "TREES_PER_PLAN", 2)
    trials = tuning.cross_validate(training_set, training_set, candidates, [0])

    assert [model.getNumTrees for model in fitted_models] == [4, 4]
    for trial in trials[:3]:
        standalone_model = design.then(
            original_fit(trial.candidate, training_set.without_fold(0))
        )
        predictions = to_pandas(
            predict(standalone_model, df.where("fold = 0"), ["label"])
        )
        assert trial.mean_auc == pytest.approx(
            pairwise_auc(predictions.label, predictions.probability)
        )
    (forest,) = [
        model
        for model in fitted_models
        if isinstance(model, RandomForestClassificationModel)
    ]
    holdout_rows = df.where("fold = 0").collect()
    tree_probabilities = np.array(
        [
            [tree.predictProbability(Vectors.dense(row[:2]))[1] for row in holdout_rows]
            for tree in forest.trees
        ]
    )
    for trial in trials[3:]:
        scores = tree_probabilities[: trial.candidate.settings["trees"]].sum(axis=0)
        assert trial.mean_auc == pytest.approx(
            pairwise_auc([row.label for row in holdout_rows], scores)
        )


def test_random_search_saves_candidate_with_best_validation_auc(
    spark, medium_dir, tmp_path
):
    grids = {
        "random_forest": {"trees": [1, 30], "max_depth": [4]},
        "boosted_trees": {"trees": [2], "max_depth": [1]},
    }
    trials = training.tree_random_search(
        spark, medium_dir, str(tmp_path), draws=3, folds=2, grids=grids
    ).collect()

    (best,) = [trial for trial in trials if trial.is_best]
    assert len(trials) == 3 and all(
        0.5 < auc < 0.85 for trial in trials for auc in trial.fold_aucs
    )
    assert (
        json.loads(best.settings)["trees"]
        == load_model(spark, str(tmp_path / "model")).stages[-1].getNumTrees
        == 30
    )


def test_extreme_encounters_get_high_anomaly_scores(spark, medium_dir):
    encounters = run_sql(medium_dir, "FROM encounters").to_pandas()
    encounters = encounters.merge(
        to_pandas(cleaning.isolation_outliers(spark, medium_dir)), validate="one_to_one"
    )
    measures = encounters[list(MEASURES)]
    is_extreme = ((measures - measures.mean()).abs() > 4 * measures.std()).any(axis=1)

    assert (encounters.anomaly_score.isna() == measures.isna().any(axis=1)).all()
    assert (
        encounters.anomaly_score.dropna().between(0.3, 1).all()
        and 0.01 < encounters.is_outlier.mean() < 0.03
    )
    assert (
        encounters.anomaly_score[encounters.is_outlier].min(skipna=False)
        > encounters.anomaly_score[~encounters.is_outlier].max()
    )
    assert encounters.anomaly_score[
        is_extreme
    ].mean() > encounters.anomaly_score.quantile(0.9)


def test_anomaly_scores_ignore_partitioning_and_identical_rows_are_inliers(spark):
    df = spark.range(6000).selectExpr("id", "pmod(hash(id), 50) AS varied", "3 AS same")
    scored_df = with_anomaly_scores(df, "id", ["varied"])
    assert_same_rows(
        with_anomaly_scores(df.repartition(5), "id", ["varied"]), scored_df
    )
    (result,) = (
        with_anomaly_scores(df, "id", ["same"])
        .select("anomaly_score", "is_outlier")
        .distinct()
        .collect()
    )
    assert result == (pytest.approx(0.5), False)


def test_isolation_forest_uses_full_table_for_sampling_and_threshold(
    spark, monkeypatch
):
    captured_samples = []
    original_fit = IsolationForest.fit
    monkeypatch.setattr(
        IsolationForest,
        "fit",
        lambda samples, rng: captured_samples.append(samples)
        or original_fit(samples, rng),
    )
    df = spark.range(100_000).selectExpr("id", "hash(id) AS other")
    outlier_count = (
        with_anomaly_scores(df, "id", ["id", "other"]).where("is_outlier").count()
    )

    sampled_ids = captured_samples[0][:, :, 0]
    assert (
        sampled_ids.shape == (100, 256)
        and 22_000 < len(np.unique(sampled_ids)) < 23_200
        and abs(sampled_ids.mean() - 50_000) < 1000
    )
    assert 1990 <= outlier_count <= 2000
