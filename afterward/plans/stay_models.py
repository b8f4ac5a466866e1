"""End-to-end jobs that produce saved models and per-stay predictions from the raw hospital tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.columns import flag
from afterward.learning import (
    backtests,
    classifiers,
    configured,
    selection,
    shapley,
    tuning,
)
from afterward.learning.configured import KEY
from afterward.learning.permutation import permutation_importance
from afterward.learning.settings import Settings, load_settings
from afterward.learning.steps import Design, predict
from afterward.learning.training_set import TrainingSet
from afterward.operators import feature_table, metrics, reports
from afterward.operators.cleaning_stages import clean_tables
from afterward.operators.joins import union_all
from afterward.operators.labels import STAY_LABEL
from afterward.operators.splits import HELD_OUT, TEST, TRAIN, with_temporal_split
from afterward.session import run_concurrently
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.store import Outputs
from afterward.sources.tables import read_tables, create_small_dataframe

# Strong regularization prevents rare, misspelt categories from getting large coefficients.
FIXED_MODEL_C = 0.05


def records_to_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and aggregate the hospital tables, train a logistic model on the oldest stays, and score every stay.

    Writes the model (including scaling and encoding), predictions, feature importances, and metrics for the
    validation and test splits.
    """
    outputs = Outputs(spark, output_dir)
    stays = with_temporal_split(
        materialize_as_parquet(_load_stay_counts(spark, data_dir)), [KEY]
    )
    design = configured.fit_design(stays.filter(TRAIN), load_settings(interactions=[]))
    training_set = TrainingSet.of(stays.filter(TRAIN), design, STAY_LABEL)
    model = classifiers.fit_logistic(training_set, c=FIXED_MODEL_C)

    predictions_df = outputs.table("predictions").replace(
        _predict_stays(stays, design, model)
    )
    outputs.store(
        model=design.then(model),
        importances=_build_importance_table(spark, design, model),
        metrics=metrics.compute_summary_metrics(
            predictions_df.filter(HELD_OUT), STAY_LABEL, ["split"]
        ),
    )
    return predictions_df


def configured_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Run filtering, encoding, feature selection, rebalancing, tuning and evaluation from a settings file.

    Returns one row per model family and held-out split, with the best hyperparameters, their cross-validated AUC
    and the split's metrics. Saves each family's model to ``models/<family>`` and writes the predictions,
    importances, trials, curves and explanations. All fitting uses only the training split.

    The default grids evaluate 330 hyperparameter combinations on five folds each, which requires a cluster. Use a
    settings file to specify smaller grids.
    """
    settings = load_settings(settings_file)
    outputs = Outputs(spark, output_dir)
    stays = configured.split_stays(_load_stay_counts(spark, data_dir), settings)
    train_df = materialize_as_parquet(
        configured.remove_outliers(stays.filter(TRAIN), settings)
    )

    balanced_df, original_df = configured.prepare_folds(
        train_df, settings.search_folds, settings
    )
    candidates = configured.build_candidates(settings)
    trials = configured.cross_validate(
        balanced_df, original_df, candidates, settings.search_folds, settings
    )
    best_trials = tuning.get_best_trial_per_family(trials)
    design = configured.fit_preprocessing(train_df, settings)
    training_set = TrainingSet.of(balanced_df, design, STAY_LABEL)
    fitted_models = run_concurrently(
        spark,
        [
            partial(trial.candidate.fit, training_set, settings.seed)
            for trial in best_trials
        ],
    )
    models = {
        trial.candidate.family: model
        for trial, model in zip(best_trials, fitted_models)
    }
    best_candidate = tuning.get_best_trial(best_trials).candidate
    predictions_df = outputs.table("predictions").replace(
        _union_model_results(models, partial(_predict_stays, stays, design))
    )

    stored_outputs = outputs.store(
        **_plan_final_cross_validation(train_df, best_candidate, settings),
        **_plan_explanations(
            stays, design, models, models[best_candidate.family], settings
        ),
        **_build_test_curves(predictions_df.filter(TEST), list(models)),
        **{f"models/{family}": design.then(model) for family, model in models.items()},
        metrics=metrics.compute_summary_metrics(
            predictions_df.filter(HELD_OUT), STAY_LABEL, ["model", "split"]
        ),
        importances=_union_model_results(
            models, partial(_build_importance_table, spark, design)
        ),
        trials=tuning.build_trial_table(spark, trials),
    )
    best_trials_df = tuning.build_trial_table(spark, best_trials).selectExpr(
        "model", "settings", "mean_auc AS search_auc", "is_best"
    )
    return best_trials_df.join(stored_outputs["metrics"], "model")


def evaluate_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature set's incremental value by fitting logistic models on cumulative feature sets.

    Models are trained on the oldest stays. Their AUCs on the later validation and test stays show which feature
    sets are worth maintaining.
    """
    stays = feature_table.build_training_table(
        read_tables(spark, data_dir, feature_table.SOURCE_TABLES)
    )
    return backtests.compare_feature_sets(
        stays, feature_table.get_feature_sets(stays.columns)
    )


def backtest_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest quarterly retraining of a logistic model on point-in-time data.

    Readmission records arrive late, so each model sees fewer positives than the final data contains. Writes a
    prediction for each discharged stay, and ``quarterly_metrics`` for each quarter that had a model.
    """
    outputs = Outputs(spark, output_dir)
    tables = read_tables(spark, data_dir)
    settings = load_settings()
    stays = reports.build_labelled_stay_counts(tables)
    scored_df = backtests.retrain_quarterly(
        stays, tables["readmissions"], settings.numerical, settings.categorical
    )
    output_cols = (
        KEY,
        "quarter_start",
        "train_rows",
        "train_positives",
        STAY_LABEL,
        "probability",
    )
    predictions_df = outputs.table("predictions").replace(
        scored_df.select(*output_cols)
    )
    non_null_predictions_df = predictions_df.filter("probability IS NOT NULL")
    outputs.store(
        quarterly_metrics=metrics.compute_summary_metrics(
            non_null_predictions_df, STAY_LABEL, ["quarter_start"]
        )
    )
    return predictions_df


def _load_stay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_labelled_stay_counts(
        clean_tables(read_tables(spark, data_dir))
    )


def _predict_stays(stays: DataFrame, design: Design, model: Transformer) -> DataFrame:
    scored_df = predict(design.then(model), stays, [KEY, "split", STAY_LABEL])
    return scored_df.withColumn(
        "prediction", flag(F.col("probability") >= metrics.DECISION_THRESHOLD)
    )


def _build_importance_table(
    spark: SparkSession, design: Design, model: Transformer
) -> DataFrame:
    return selection.build_importance_table(
        spark, design.names, classifiers.importances(model)
    )


def _union_model_results(
    models: Mapping[str, Transformer], build_result: Callable[[Transformer], DataFrame]
) -> DataFrame:
    return union_all(
        build_result(model).select(F.lit(name).alias("model"), "*")
        for name, model in models.items()
    )


def _build_test_curves(
    predictions_df: DataFrame, families: list[str]
) -> dict[str, DataFrame]:
    """Build each model's confusion matrix and ROC, precision-recall and calibration curves from test predictions."""
    threshold_counts = metrics.count_by_threshold(
        predictions_df, STAY_LABEL, ["model"], "probability"
    )
    models_df = create_small_dataframe(
        predictions_df.sparkSession, zip(families), "model string"
    )
    return {
        "confusion_matrix": metrics.compute_confusion_matrix(
            predictions_df, STAY_LABEL, ["model"]
        ),
        "roc_curve": metrics.compute_roc_curve(threshold_counts, models_df),
        "precision_recall_curve": metrics.compute_precision_recall_curve(
            threshold_counts, ["model"]
        ),
        "calibration_curve": metrics.compute_calibration_curve(
            predictions_df, STAY_LABEL, ["model"]
        ),
    }


def _plan_final_cross_validation(
    train_df: DataFrame, best_candidate: tuning.Candidate, settings: Settings
) -> dict[str, Callable[[], DataFrame]]:
    """Return a named callable that cross-validates the best candidate on new folds, or an empty dict if disabled."""

    def run_cross_validation() -> DataFrame:
        cv_data = configured.prepare_folds(train_df, settings.final_folds, settings)
        trials = configured.cross_validate(
            *cv_data, [best_candidate], settings.final_folds, settings
        )
        return tuning.build_trial_table(train_df.sparkSession, trials)

    return (
        {"final_cross_validation": run_cross_validation} if settings.final_folds else {}
    )


def _plan_explanations(
    stays: DataFrame,
    design: Design,
    models: Mapping[str, Transformer],
    best_model: Transformer,
    settings: Settings,
) -> dict[str, Callable[[], DataFrame]]:
    """Return callables that compute the configured explanations on the test split, keyed by output name."""

    def compute_attributions() -> DataFrame:
        encoded_df = design.encode(stays)
        background = shapley.sample_background(
            encoded_df.filter(TRAIN), KEY, seed=settings.seed
        )
        return shapley.attributions(
            models["boosted_trees"],
            encoded_df.filter(TEST),
            KEY,
            design.names,
            background,
        )

    def with_score(df: DataFrame) -> DataFrame:
        return predict(design.then(best_model), df, df.columns).withColumnRenamed(
            "probability", "score"
        )

    tasks = {}
    if "shap" in settings.explanations and "boosted_trees" in models:
        tasks["attributions"] = compute_attributions
    if "permutation" in settings.explanations:
        feature_cols = settings.numerical + settings.categorical
        tasks["permutation_importance"] = partial(
            permutation_importance,
            stays.filter(TEST),
            KEY,
            STAY_LABEL,
            feature_cols,
            with_score,
            settings.seed,
        )
    return tasks
