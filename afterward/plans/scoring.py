"""Jobs that score forms and requests with a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.columns import flag
from afterward.functions.draws import DEFAULT_SEED
from afterward.learning import linear_models
from afterward.learning.classifiers import fit_logistic
from afterward.learning.designs import (
    build_extended_design,
    build_request_design,
    with_median_imputation,
)
from afterward.learning.steps import predict
from afterward.learning.training_set import TrainingSet
from afterward.operators import encounters, metrics
from afterward.operators.encounters import KEY, LABEL
from afterward.operators.metrics import DECISION_THRESHOLD
from afterward.operators.splits import TEST, TRAIN, stratified_split
from afterward.sources.store import Outputs, load_model, get_latest_version, save_model
from afterward.sources.tables import read_table, stream_table
from afterward.streaming import scoring


def score_form_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "full",
) -> DataFrame:
    """Predict a probability and risk level for each submitted form, overwriting previous predictions.

    Loads the model from the weights table in ``model_dir``, which defaults to ``data_dir``. Forms are never
    rejected; missing values are treated as 0.
    """
    model = linear_models.load_model(
        read_table(spark, model_dir or data_dir, "model_weights"), model_name
    )
    scored_df = linear_models.score_forms(
        read_table(spark, data_dir, "form_requests"), model
    )
    predictions_df = scored_df.select("request_id", "probability", "prediction", "risk")
    return Outputs(spark, output_dir).table("form_predictions").replace(predictions_df)


def score_forms_with_trained_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every form with the trained model saved in ``model_dir`` and write the predictions."""
    model = load_model(spark, f"{model_dir}/model")
    scored_df = predict(
        model, read_table(spark, data_dir, "form_requests"), ["request_id"]
    )
    is_high_risk = F.col("probability") > DECISION_THRESHOLD
    predictions_df = scored_df.withColumns(
        {
            "prediction": flag(is_high_risk),
            "risk": F.when(is_high_risk, "High").otherwise("Low"),
        }
    )
    return Outputs(spark, output_dir).table("form_predictions").replace(predictions_df)


def train_and_score_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic model to all labelled encounters, save it, and score every form with the saved model.

    The saved pipeline includes preprocessing, so scoring uses the same derived features and medians as training.
    """
    outputs = Outputs(spark, output_dir)
    labelled_df = encounters.filter_labelled(read_table(spark, data_dir, "encounters"))
    design = with_median_imputation(build_extended_design(labelled_df), labelled_df)
    outputs.store(
        model=design.then(fit_logistic(TrainingSet.of(labelled_df, design, LABEL)))
    )
    return score_forms_with_trained_model(
        spark, data_dir, outputs.location, outputs.location
    )


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "short",
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and score a stream of JSON requests.

    Appends predictions and rejected requests, with their body and rejection reason, to ``answers``. Rerunning with
    the same ``output_dir`` resumes from the checkpoint.
    """
    model = linear_models.load_model(
        read_table(spark, model_dir or data_dir, "model_weights"), model_name
    )
    return _run_request_scoring(Outputs(spark, output_dir), data_dir, model, every)


def train_request_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a logistic model on only the four request fields, save it, and write and return its test AUC."""
    outputs = Outputs(spark, output_dir)
    design = build_request_design()
    complete_df = encounters.filter_labelled(
        read_table(spark, data_dir, "encounters")
    ).dropna(subset=list(design.numbers))
    split_df = stratified_split(
        complete_df.filter(encounters.encode_gender().isNotNull()),
        KEY,
        LABEL,
        seed=seed,
    )
    model = design.then(
        fit_logistic(TrainingSet.of(split_df.filter(TRAIN), design, LABEL))
    )
    test_auc_df = metrics.auc(
        predict(model, split_df.filter(TEST), [LABEL, "split"]),
        LABEL,
        ["split"],
        "probability",
    )
    return outputs.store(model=model, test_auc=test_auc_df)["test_auc"]


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score requests as in ``score_request_stream``, using the model saved by ``train_request_model``.

    The model is copied to the output directory on the first run, so a resumed stream stays pinned to it even if
    ``model_dir`` contains a newer version.
    """
    outputs = Outputs(spark, output_dir)
    if not get_latest_version(spark, outputs.path("served_model")):
        save_model(
            spark, load_model(spark, f"{model_dir}/model"), outputs.path("served_model")
        )
    return _run_request_scoring(
        outputs, data_dir, load_model(spark, outputs.path("served_model")), every
    )


def train_and_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    request_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run ``train_request_model`` on the encounters table, then score requests with ``serve_requests``.

    The model is saved to ``model_dir``, which defaults to ``output_dir``. Requests are read from ``request_dir``,
    which defaults to ``data_dir``.
    """
    output_path = Outputs(spark, output_dir).location
    train_request_model(spark, data_dir, model_dir or output_path)
    return serve_requests(
        spark, request_dir or data_dir, model_dir or output_path, output_path, every
    )


def _run_request_scoring(
    outputs: Outputs,
    data_dir: str,
    model: linear_models.LinearModel | PipelineModel,
    every: str | None,
) -> DataFrame:
    responses_df = scoring.answers(
        stream_table(outputs.spark, data_dir, "api_requests"), model
    )
    scoring.append_responses(
        responses_df, outputs.path("answers"), every
    ).awaitTermination()
    stored_df = outputs.spark.read.schema(responses_df.schema).parquet(
        outputs.path("answers")
    )
    return stored_df.select("request_id", "status", "probability", "readmitted")
