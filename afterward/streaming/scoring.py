"""Streaming inference for API requests and forms."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterward.functions.columns import flag, utc_date
from afterward.learning.linear_models import LinearModel, probability, score_forms
from afterward.learning.steps import predict
from afterward.operators.metrics import DECISION_THRESHOLD
from afterward.operators.requests import NUMBER_FIELDS, TEXT_FIELDS, parse_requests
from afterward.sources.store import VersionedTable
from afterward.streaming.copies import deduplicate_stream
from afterward.streaming.sinks import write_stream_to_table, start


def answers(requests_df: DataFrame, model: LinearModel | PipelineModel) -> DataFrame:
    """Return one response per request ID: 'scored' with a prediction, or 'rejected' with the body and reason."""
    parsed_df = parse_requests(requests_df)
    is_valid = F.isnull("reason")
    # Requests only distinguish female from non-female, so weights for other gender levels do not apply.
    female_level = F.when(F.col("gender").rlike(r"(?i)\Afemale\z"), "Female")
    if isinstance(model, LinearModel):
        scored_df = parsed_df.withColumn("gender", female_level).withColumn(
            "score", model.score(NUMBER_FIELDS, TEXT_FIELDS)
        )
        probability_col = probability("score")
        is_high_risk = F.col("score") > 0
    else:
        scored_df = predict(
            model,
            parsed_df.withColumn("gender", female_level.otherwise("Male")),
            [*requests_df.columns, "reason"],
        )
        probability_col = F.col("probability")
        is_high_risk = F.col("probability") > DECISION_THRESHOLD
    responses_df = scored_df.select(
        "request_id",
        "received_at",
        F.when(is_valid, "scored").otherwise("rejected").alias("status"),
        F.when(~is_valid, F.col("request_body")).alias("request_body"),
        "reason",
        F.when(is_valid, probability_col).alias("probability"),
        F.when(is_valid, flag(is_high_risk)).alias("readmitted"),
    )
    return deduplicate_stream(responses_df, "request_id")


def append_responses(
    responses_df: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Append the ``answers`` to Parquet files: predictions in ``status=scored``, the rest in ``status=rejected``.

    Spark's file sink commits both folders together, so each request lands in one of them exactly once.
    """
    writer = (
        responses_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", location)
    )
    return start(responses_df.sparkSession, writer, location, every)


def daily_risk(forms_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the form count, high-risk count and mean probability for each UTC day."""
    grouped_by_day = score_forms(forms_df, model).groupBy(
        utc_date("received_at").alias("request_date")
    )
    return grouped_by_day.agg(
        F.count("*").alias("requests"),
        F.sum("prediction").alias("high_risk"),
        F.avg("probability").alias("mean_probability"),
    )


def upsert_daily_risk(
    forms_df: DataFrame,
    model: LinearModel,
    table: VersionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ``daily_risk`` into a table keyed by ``request_date``. Late forms update the row for their date."""
    return write_stream_to_table(table, daily_risk(forms_df, model), every)
