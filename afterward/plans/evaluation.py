"""Jobs that evaluate the saved linear models and the rule-based score against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.columns import utc_date
from afterward.functions.draws import DEFAULT_SEED
from afterward.learning import linear_models, permutation
from afterward.operators import drift, encounters, labels, metrics, risk_rules
from afterward.operators.encounters import KEY, LABEL
from afterward.operators.stay_features import join_patient_demographics
from afterward.sources.schemas import FORM_FIELDS, MEASURES
from afterward.sources.tables import read_table, read_tables, create_small_dataframe

BY_MODEL = ["model_name"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each saved model.

    A model that performs worse than chance is treated as having inverted classes and is marked as ``flipped``.
    """
    models, scored = _score_with_saved_models(spark, data_dir)
    return metrics.correct_inverted_auc(
        _join_metrics_to_models(
            models, metrics.auc(scored, LABEL, BY_MODEL), ["positives", "negatives"]
        )
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's ROC curve: the true and false positive rates at each threshold."""
    models, scored = _score_with_saved_models(spark, data_dir)
    points = metrics.compute_roc_curve(
        metrics.count_by_threshold(scored, LABEL, BY_MODEL), models
    )
    return points.withColumn("threshold", linear_models.probability("threshold"))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's precision and recall at each threshold."""
    _, scored = _score_with_saved_models(spark, data_dir)
    points = metrics.compute_precision_recall_curve(
        metrics.count_by_threshold(scored, LABEL, BY_MODEL), BY_MODEL
    )
    return points.withColumn("threshold", linear_models.probability("threshold"))


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each saved model's ROC curve and AUC in one scan. Output size is independent of input size."""
    models, scored = _score_with_saved_models(spark, data_dir)
    return metrics.approximate_roc(scored, LABEL, models)


def confusion_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix and log loss. Probabilities of 0.5 or more count as positive."""
    models, scored = _score_with_saved_models(spark, data_dir)
    return _join_metrics_to_models(
        models,
        metrics.compute_confusion_matrix(scored, LABEL, BY_MODEL),
        list(metrics.CONFUSION_MATRIX_COLUMNS),
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics for each saved model, since accuracy alone hides poor minority-class performance."""
    return metrics.build_classification_report(
        confusion_and_log_loss(spark, data_dir), BY_MODEL
    )


def calibration_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare each saved model's predicted probabilities with the observed positive rate in each bin."""
    _, scored = _score_with_saved_models(spark, data_dir)
    return metrics.compute_calibration_curve(scored, LABEL, BY_MODEL, bins)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "full",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a saved model's feature importances by permuting one feature at a time."""
    score = linear_models.load_model(
        read_table(spark, data_dir, "model_weights"), model_name
    ).score()
    labelled = encounters.filter_labelled(read_table(spark, data_dir, "encounters"))
    return permutation.permutation_importance(
        labelled,
        KEY,
        LABEL,
        list(FORM_FIELDS),
        lambda df: df.withColumn("score", score),
        seed,
    )


def rule_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule-based risk score against recorded readmissions, by discharge month."""
    tables = read_tables(spark, data_dir, ["admissions", "patients", "readmissions"])
    scored = risk_rules.compute_rule_risk_scores(
        join_patient_demographics(tables["admissions"], tables["patients"])
    )
    return risk_rules.backtest_by_month(
        labels.with_label(scored, tables["readmissions"]), labels.STAY_LABEL
    )


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift between form requests and labelled encounters, without waiting for request outcomes.

    For each UTC month and field, reports missing values, values unseen in training, and a distance from 0 to 1
    between the two distributions. Category codes are treated as categorical values.
    """
    month = F.trunc(utc_date("received_at"), "month")
    form_requests = read_table(spark, data_dir, "form_requests").withColumn(
        "request_month", month
    )
    baseline = encounters.filter_labelled(read_table(spark, data_dir, "encounters"))
    categorical_columns = [name for name in FORM_FIELDS if name not in MEASURES]
    return drift.build_drift_report(
        baseline, form_requests, "request_month", MEASURES, categorical_columns
    )


def _score_with_saved_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the saved model names and the labelled encounters scored by each model."""
    weights = read_table(spark, data_dir, "model_weights")
    labelled = encounters.filter_labelled(read_table(spark, data_dir, "encounters"))
    if weights.count() > linear_models.MAX_INLINE_WEIGHTS:
        return weights.select("model_name").distinct(), linear_models.score_by_join(
            labelled, weights, KEY, [LABEL]
        )
    models = linear_models.load_models(weights)
    return create_small_dataframe(
        spark, zip(models), "model_name string"
    ), linear_models.score_with_models(labelled, models, [LABEL])


def _join_metrics_to_models(
    models: DataFrame, model_metrics: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Return one row of metrics per model, with zero counts for models that scored no encounters."""
    return models.join(model_metrics, BY_MODEL, "left").fillna(0, count_columns)
