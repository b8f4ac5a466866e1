"""Tests for the fixed and configurable training pipelines on the raw hospital tables."""

import numpy as np
import pytest

from afterward.learning import configured, tuning
from afterward.learning.settings import load_settings
from afterward.learning.steps import Design, predict
from afterward.learning.training_set import TrainingSet
from afterward.operators import reports
from afterward.operators.cleaning_stages import clean_tables
from afterward.plans import stay_models
from afterward.sources.store import Outputs, load_model
from afterward.sources.tables import read_tables
from tests.support import assert_same_rows, pairwise_auc, run_named_query, to_pandas

FAST_CONFIG_TOML = """
seed = 7

[cleaning]
handle_missing = "flag"

[features]
encoding = "target"
features_to_select = 12

[training]
search_folds = 2

[evaluation]
final_folds = 3

[models.logistic]
c = [0.01, 1.0]

[models.boosted_trees]
trees = [3]
max_depth = [2]
"""


@pytest.fixture(scope="module")
def stays(spark, small_dir):
    return spark.createDataFrame(run_named_query(small_dir, "admission_true_counts"))


def test_model_trained_on_temporal_split_scores_every_cleaned_stay(
    spark, medium_dir, tmp_path
):
    predictions = to_pandas(
        stay_models.records_to_predictions(spark, medium_dir, str(tmp_path))
    )
    assert sorted(predictions.admission_id) == sorted(
        run_named_query(medium_dir, "known_stays")["admission_id"].to_pylist()
    )

    admissions = run_named_query(medium_dir, "clean_admissions").to_pandas()
    predictions = predictions.merge(admissions).sort_values(
        ["admission_date", "admission_id"]
    )
    holdout_size = len(predictions) // 5
    test_predictions = predictions[predictions.split == "test"]
    assert (
        predictions.split.tolist()
        == ["train"] * (len(predictions) - 2 * holdout_size)
        + ["validation"] * holdout_size
        + ["test"] * holdout_size
    )
    assert predictions.probability.between(0, 1).all()
    test_metrics = (
        Outputs(spark, str(tmp_path))
        .table("metrics")
        .read()
        .where("split = 'test'")
        .first()
    )
    assert test_metrics.auc == pytest.approx(
        pairwise_auc(test_predictions.readmission_30_day, test_predictions.probability)
    )
    assert test_metrics.auc >= 0.57
    assert to_pandas(
        Outputs(spark, str(tmp_path)).table("importances").read()
    ).importance.sum() == pytest.approx(1)


def test_configured_run_saves_models_that_reproduce_predictions(
    spark, medium_dir, tmp_path
):
    (tmp_path / "settings.toml").write_text(FAST_CONFIG_TOML)
    outputs = Outputs(spark, str(tmp_path / "output"))
    summary_df = stay_models.configured_training_run(
        spark, medium_dir, outputs.location, str(tmp_path / "settings.toml")
    )
    summary = to_pandas(summary_df)

    assert (
        len(summary) == 4
        and summary.is_best.sum() == 2
        and (summary[summary.is_best].auc > 0.57).all()
    )
    assert outputs.table("trials").read().count() == 3
    assert outputs.table("importances").read().count() == 2 * 12
    assert outputs.table("permutation_importance").read().count() == 13
    assert (
        outputs.table("attributions").read().select("feature").distinct().count() == 12
    )
    assert len(outputs.table("final_cross_validation").read().first().fold_aucs) == 3
    assert (
        load_model(spark, outputs.path("models/boosted_trees")).stages[-1].getSeed()
        == 7
    )

    cleaned_df = reports.build_labelled_stay_counts(
        clean_tables(read_tables(spark, medium_dir))
    ).where("length_of_stay BETWEEN 1 AND 30")
    assert_same_rows(
        predict(
            load_model(spark, outputs.path("models/logistic")),
            cleaned_df,
            ["admission_id"],
        ),
        outputs.table("predictions")
        .read()
        .where("model = 'logistic'")
        .select("admission_id", "probability"),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[cleaning]\nmin_stay = 2", "unknown setting 'min_stay'"),
        ('[features]\nencoding = "hash"', "unknown encoding 'hash'"),
        ('[features]\nnumerical = ["age"]', "unknown factor of an interaction"),
        ("[models.network]\nlayers = [2]", "unknown model family 'network'"),
        ("[models.logistic]\ndepth = [2]", "unknown option of logistic 'depth'"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_settings(str(tmp_path / "settings.toml"))


def test_default_search_settings_match_declared_grids():
    settings = load_settings()
    assert configured.build_candidates(settings) == tuning.grid(
        {**tuning.LOGISTIC_GRID, **tuning.TREE_GRIDS}
    )
    assert (
        len(configured.build_candidates(settings)),
        settings.search_folds,
        settings.final_folds,
    ) == (330, 5, 10)


def test_target_encoded_id_does_not_leak_labels_in_cross_validation(spark):
    df = spark.range(1500).selectExpr(
        "id AS admission_id",
        "string(id div 2) AS bed",
        "pmod(hash(id, 1), 80) AS age",
        "int(pmod(hash(id, 2), 3) = 0) AS readmission_30_day",
        "'train' AS split",
    )
    feature_settings = {
        "numerical": ["age"],
        "categorical": ["bed"],
        "interactions": [],
        "encoding": "target",
    }
    settings = load_settings(
        imbalance_method="none", features_to_select=1, **feature_settings
    )
    cv_dfs = configured.prepare_folds(df, 3, settings)
    (trial,) = configured.cross_validate(
        *cv_dfs, [tuning.Candidate("logistic", {})], 3, settings
    )
    assert trial.row_count == 1500 and trial.mean_auc == pytest.approx(0.5, abs=0.05)


def test_outlier_filter_keeps_returning_patients_when_most_stays_are_first_admissions(
    spark,
):
    df = spark.range(1000).selectExpr(
        "int(id % 5 = 0) AS previous_admissions", "if(id = 1, 900, id % 70) AS age"
    )
    filtered_df = configured.remove_outliers(
        df, load_settings(numerical=df.columns, interactions=[])
    )
    assert filtered_df.selectExpr("count(*)", "sum(previous_admissions)").first() == (
        999,
        200,
    )


def test_drops_incomplete_stays_before_temporal_split(stays):
    result = to_pandas(
        configured.split_stays(
            stays, load_settings(handle_missing="drop", split="temporal", max_los=5)
        )
    )
    assert (
        result.avg_previous_los.notna().all()
        and result.length_of_stay.between(1, 5).all()
    )
    dates_by_split = (
        result.dropna(subset="admission_date").groupby("split").admission_date
    )
    assert dates_by_split.max()["train"] <= dates_by_split.min()["test"]


@pytest.mark.parametrize("method", ["iqr", "zscore", "isolation"])
def test_each_outlier_method_removes_stay_with_highest_lab_count(stays, method):
    before = to_pandas(stays)
    after = to_pandas(
        configured.remove_outliers(stays, load_settings(outlier_method=method))
    )
    assert after.lab_test_count.max() < before.lab_test_count.max() and len(
        after
    ) > 0.8 * len(before)


@pytest.mark.parametrize(
    "method", ["adasyn", "random_oversample", "random_undersample"]
)
def test_each_resampling_method_balances_only_training_rows(stays, method):
    feature_settings = {
        "numerical": ["age", "avg_previous_los"],
        "categorical": [],
        "interactions": [],
    }
    settings = load_settings(imbalance_method=method, **feature_settings)
    cv_dfs = configured.prepare_folds(stays, 2, settings)
    balanced, original = (
        TrainingSet.of(df, Design([], ["age"]), "readmission_30_day") for df in cv_dfs
    )
    assert balanced.positives == balanced.negatives and original.size == stays.count()


def test_feature_vector_includes_label_encoding_and_polynomial_terms(stays):
    settings = load_settings(
        numerical=["age", "length_of_stay"],
        categorical=["gender"],
        interactions=[["length_of_stay", "age"]],
        polynomial_degree=2,
        encoding="label",
        scale=False,
    )
    design = configured.fit_design(stays.where("gender IN ('F', 'M')"), settings)
    input_df = stays.sparkSession.sql(
        "SELECT 50 AS age, 3 AS length_of_stay, explode(array('M', 'unseen')) AS gender"
    )
    feature_vectors = np.stack(
        to_pandas(design.encode(input_df).select("inputs")).inputs
    )
    assert feature_vectors.tolist() == [
        [50, 3, 150, 2500, 9, 1],
        [50, 3, 150, 2500, 9, -1],
    ]
