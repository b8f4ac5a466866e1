"""Jobs that train, tune and explain models on the encounters table.

Jobs that persist a model save it, including its encoding stages, as ``model`` in the output directory.
"""

from decimal import Decimal
from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.columns import flag
from afterward.functions.draws import DEFAULT_SEED
from afterward.learning import classifiers, shapley, tuning
from afterward.learning.designs import (
    build_extended_design,
    build_basic_design,
    with_median_imputation,
)
from afterward.learning.logistic import (
    ModelVariant,
    fit_variants,
    compute_objectives,
    score_held_out,
)
from afterward.learning.steps import Design, predict
from afterward.learning.training_set import TrainingSet
from afterward.operators import encounters, metrics
from afterward.operators.encounters import KEY, LABEL
from afterward.operators.joins import union_all
from afterward.operators.metrics import DECISION_THRESHOLD, SUMMARY_METRICS
from afterward.operators.splits import (
    TEST,
    TRAIN,
    with_stratified_folds,
    stratified_split,
)
from afterward.session import run_concurrently
from afterward.sources.scratch import checkpointed
from afterward.sources.store import Outputs, load_model, save_model
from afterward.sources.tables import read_table, create_small_dataframe


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on all complete encounters and return its log-odds coefficients."""
    complete_df = encounters.filter_complete_cases(
        read_table(spark, data_dir, "encounters")
    )
    training_set = TrainingSet.of(complete_df, build_basic_design(complete_df), LABEL)
    variants = [ModelVariant(c=1.0, penalty="l2")]
    weights = fit_variants(training_set, variants)
    (objective,) = compute_objectives(training_set, variants, weights)
    coefficients = zip([*training_set.names, "intercept"], *weights)
    return create_small_dataframe(
        spark,
        [(*coefficient, objective, training_set.size) for coefficient in coefficients],
        "feature string, coefficient double, objective double, row_count bigint",
    )


def train_logistic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a logistic model, score every complete encounter, and write the test evaluation reports.

    If the test AUC is below 0.5, the reported probabilities are inverted (1 - p); the saved model is unchanged.
    """
    outputs = Outputs(spark, output_dir)
    split_df = stratified_split(
        encounters.filter_complete_cases(read_table(spark, data_dir, "encounters")),
        KEY,
        LABEL,
        seed=seed,
    )
    design = build_basic_design(split_df)
    model = _save_and_reload(
        outputs,
        design.then(
            classifiers.fit_logistic(
                TrainingSet.of(split_df.filter(TRAIN), design, LABEL)
            )
        ),
    )
    scored_df = checkpointed(predict(model, split_df, [KEY, LABEL, "split"]))

    test_auc_df = metrics.correct_inverted_auc(
        metrics.auc(scored_df.filter(TEST), LABEL, ["split"], "probability")
    )
    is_flipped = outputs.table("test_auc").replace(test_auc_df).first().flipped
    if is_flipped:
        scored_df = scored_df.withColumn("probability", 1 - F.col("probability"))

    def build_roc_curve() -> DataFrame:
        threshold_counts = metrics.count_by_threshold(
            scored_df.filter(TEST), LABEL, ["split"], "probability"
        )
        return metrics.compute_roc_curve(
            threshold_counts, create_small_dataframe(spark, [["test"]], "split string")
        )

    confusion_df = metrics.compute_confusion_matrix(scored_df.filter(TEST), LABEL)
    prediction_cols = {
        "prediction": flag(F.col("probability") >= DECISION_THRESHOLD),
        "flipped": F.lit(is_flipped),
    }
    stored_outputs = outputs.store(
        predictions=scored_df.withColumns(prediction_cols),
        confusion_matrix=confusion_df,
        classification_report=metrics.build_classification_report(confusion_df),
        roc_curve=build_roc_curve,
    )
    return stored_outputs["predictions"]


def train_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 100,
    seed: int = DEFAULT_SEED,
    min_leaf_rows: int = 1,
) -> DataFrame:
    """Train and save boosted trees, which, unlike the logistic model, accept encounters with missing values.

    Returns predictions for all labelled encounters. Writes the test accuracy, class balance and test attributions.
    The positive class is upweighted, so the probabilities rank well but overestimate risk.
    On small datasets, increase ``min_leaf_rows`` to reduce overfitting.
    """
    outputs = Outputs(spark, output_dir)
    split_df, design, booster = _fit_boosted_model(
        spark, data_dir, trees, seed, min_leaf_rows
    )

    def score_and_evaluate() -> DataFrame:
        scored_df = predict(
            _save_and_reload(outputs, design.then(booster)),
            split_df,
            [KEY, LABEL, "split"],
        )
        predictions_df = outputs.table("predictions").replace(
            scored_df.withColumn(
                "prediction", flag(F.col("probability") > DECISION_THRESHOLD)
            )
        )
        accuracy_df = predictions_df.filter(TEST).select(
            F.avg(flag(F.col("prediction") == F.col(LABEL))).alias("accuracy")
        )
        outputs.store(
            test_accuracy=accuracy_df,
            class_balance=metrics.class_balance(predictions_df, LABEL),
        )
        return predictions_df

    return run_concurrently(
        spark,
        [
            score_and_evaluate,
            partial(_write_attributions, outputs, split_df, design, booster, seed),
        ],
    )[0]


def shapley_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the boosted model's Shapley values, in log-odds, for each test encounter.

    Writes the features ranked by mean absolute attribution to ``attribution_ranking``.
    """
    return _write_attributions(
        Outputs(spark, output_dir),
        *_fit_boosted_model(spark, data_dir, trees, seed),
        seed,
    )


def cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return out-of-fold logistic model predictions for every complete encounter.

    This gives a more stable estimate than a single test split. Writes per-fold metrics and their means to
    ``fold_metrics``.
    """
    outputs = Outputs(spark, output_dir)
    _, training_set = _prepare_cv_data(spark, data_dir, folds, seed)
    variants = [ModelVariant(held_out=fold) for fold in range(folds)]
    scored_df = score_held_out(
        training_set, variants, fit_variants(training_set, variants)
    )
    predictions_df = outputs.table("predictions").replace(
        scored_df.selectExpr(KEY, f"label {LABEL}", "fold", "probability")
    )
    # The rollup row with a null fold holds the means across folds.
    fold_rollup = metrics.compute_summary_metrics(
        predictions_df, LABEL, ["fold"]
    ).rollup("fold")
    outputs.store(
        fold_metrics=fold_rollup.agg(
            *[F.avg(name).alias(name) for name in SUMMARY_METRICS]
        )
    )
    return predictions_df


def logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = tuning.SEARCH_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune logistic regularization by cross-validated grid search, then refit the best model on all rows and save it."""
    trials = _run_hyperparameter_search(
        spark, data_dir, output_dir, tuning.grid(tuning.LOGISTIC_GRID), folds, seed
    )
    rows = [
        (
            Decimal(str(trial.candidate.settings["c"])),
            trial.candidate.settings["penalty"],
            trial.row_count,
            trial.fold_aucs,
            trial.mean_auc,
            trial is tuning.get_best_trial(trials),
        )
        for trial in trials
    ]
    params_schema = "c decimal(4,2), penalty string"
    schema = f"{params_schema}, row_count bigint, fold_aucs array<double>, mean_auc double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def tree_random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draws: int = tuning.SEARCH_ITERATIONS,
    folds: int = tuning.SEARCH_FOLDS,
    seed: int = DEFAULT_SEED,
    grids: tuning.Grids = tuning.TREE_GRIDS,
) -> DataFrame:
    """Tune random forests and boosted trees by cross-validated random search, and save the best refitted on all rows.

    With the default grids this fits up to 250 large ensembles, which takes hours even on small datasets.
    """
    candidates = tuning.sample_candidates(grids, draws, seed)
    return tuning.build_trial_table(
        spark,
        _run_hyperparameter_search(
            spark, data_dir, output_dir, candidates, folds, seed
        ),
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare model families on the same test split and save the model with the highest AUC.

    Also writes each family's test predictions.
    """
    outputs = Outputs(spark, output_dir)
    split_df = stratified_split(
        encounters.filter_complete_cases(read_table(spark, data_dir, "encounters")),
        KEY,
        LABEL,
        seed=seed,
    )
    design = build_basic_design(split_df)
    training_set = TrainingSet.of(split_df.filter(TRAIN), design, LABEL)
    fit_tasks = {
        "boosted_trees": partial(
            classifiers.fit_boosted_trees, training_set, trees, seed=seed
        ),
        "logistic": partial(classifiers.fit_logistic, training_set),
        "random_forest": partial(
            classifiers.fit_random_forest, training_set, trees, seed=seed
        ),
    }
    models = {
        name: design.then(model)
        for name, model in zip(fit_tasks, run_concurrently(spark, fit_tasks.values()))
    }

    predictions_df = outputs.table("test_predictions").replace(
        union_all(
            predict(model, split_df.filter(TEST), [KEY, LABEL]).withColumn(
                "model", F.lit(name)
            )
            for name, model in models.items()
        )
    )
    metric_rows = sorted(
        metrics.compute_summary_metrics(predictions_df, LABEL, ["model"]).collect()
    )
    best_model_name = max(metric_rows, key=lambda row: row.auc or 0).model
    save_model(spark, models[best_model_name], outputs.path("model"))
    test_row_count = predictions_df.count() // len(models)
    metrics_schema = ", ".join(f"{name} double" for name in SUMMARY_METRICS)
    return create_small_dataframe(
        spark,
        [
            (name, training_set.size, test_row_count, *values, name == best_model_name)
            for name, *values in metric_rows
        ],
        f"model string, train_rows bigint, test_rows bigint, {metrics_schema}, is_best boolean",
    )


def _save_and_reload(outputs: Outputs, model: PipelineModel) -> PipelineModel:
    """Save and reload the model so that reported results come from the same artifact downstream jobs use."""
    save_model(outputs.spark, model, outputs.path("model"))
    return load_model(outputs.spark, outputs.path("model"))


def _fit_boosted_model(
    spark: SparkSession, data_dir: str, trees: int, seed: int, min_leaf_rows: int = 1
) -> tuple[DataFrame, Design, Model]:
    encounters_df = read_table(spark, data_dir, "encounters")
    split_df = stratified_split(
        encounters.filter_labelled(encounters_df), KEY, LABEL, seed=seed
    )
    design = with_median_imputation(
        build_extended_design(encounters_df), split_df.filter(TRAIN)
    )
    training_set = TrainingSet.of(split_df.filter(TRAIN), design, LABEL)
    return (
        split_df,
        design,
        classifiers.fit_boosted_trees(
            training_set, trees, min_leaf_rows=min_leaf_rows, seed=seed
        ),
    )


def _write_attributions(
    outputs: Outputs, rows: DataFrame, design: Design, booster: Model, seed: int
) -> DataFrame:
    encoded_df = design.encode(rows)
    background = shapley.sample_background(encoded_df.filter(TRAIN), KEY, seed=seed)
    attributions_df = shapley.attributions(
        booster, encoded_df.filter(TEST), KEY, design.names, background
    )
    stored_df = outputs.table("attributions").replace(attributions_df)
    outputs.store(attribution_ranking=shapley.attribution_ranking(stored_df))
    return stored_df


def _prepare_cv_data(
    spark: SparkSession, data_dir: str, folds: int, seed: int
) -> tuple[Design, TrainingSet]:
    folds_df = with_stratified_folds(
        encounters.filter_complete_cases(read_table(spark, data_dir, "encounters")),
        KEY,
        LABEL,
        folds,
        seed,
    )
    design = build_basic_design(folds_df)
    return design, TrainingSet.of(folds_df, design, LABEL, keep=[KEY, "fold"])


def _run_hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    candidates: list[tuning.Candidate],
    folds: int,
    seed: int,
) -> list[tuning.Trial]:
    design, training_set = _prepare_cv_data(spark, data_dir, folds, seed)
    trials = tuning.cross_validate(
        training_set, training_set, candidates, range(folds), seed
    )
    best_model = design.then(
        tuning.get_best_trial(trials).candidate.fit(training_set, seed)
    )
    save_model(spark, best_model, Outputs(spark, output_dir).path("model"))
    return trials
