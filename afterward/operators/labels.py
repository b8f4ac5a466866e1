"""Readmission labels for stays. A stay can have any number of rows in the readmissions table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import flag
from afterward.operators.joins import lookup

STAY_LABEL = "readmission_30_day"


def with_readmission_counts(stays: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Add ``entries``, the number of readmission records for each stay, and ``weight``.

    ``weight`` is the number of rows a left join to those records would produce: ``max(1, entries)``.
    Reports multiply by it instead of performing that join.
    """
    counts = readmissions.groupBy(
        F.col("original_admission_id").alias("admission_id")
    ).agg(F.count("*").alias("entries"))
    return stays.join(counts, "admission_id", "left").withColumns(
        {"entries": F.zeroifnull("entries"), "weight": F.coalesce("entries", F.lit(1))}
    )


def with_label(stays: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Add the label: 1 if the stay has a readmission record, else 0."""
    with_counts = with_readmission_counts(stays, readmissions)
    return with_counts.withColumn(STAY_LABEL, flag(F.col("entries") > 0)).drop(
        "entries", "weight"
    )


def join_readmission_labels(stays: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Return one positive row per readmission record of a stay, and one negative row per stay without any.

    This is a left join, written as a union of a semi join and an anti join because Spark cannot split a
    skewed key on the right side of a left join. ``readmission_id`` distinguishes rows of the same stay.
    """
    stay_ids = stays.select("admission_id")
    readmission_labels = readmissions.selectExpr(
        "original_admission_id AS admission_id",
        f"1 AS {STAY_LABEL}",
        "days_between AS days_to_readmission",
        "readmission_id",
    )
    positives = lookup(readmission_labels, stay_ids, "admission_id", "left_semi")
    negatives = stay_ids.join(
        readmission_labels.select("admission_id").distinct(),
        "admission_id",
        "left_anti",
    )
    return positives.unionByName(
        negatives.withColumn(STAY_LABEL, F.lit(0)), allowMissingColumns=True
    )
