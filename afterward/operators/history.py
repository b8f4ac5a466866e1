"""Compute patient history features as of each admission.

Self-joining a patient's stays is quadratic. Instead, events are aggregated per patient and day,
accumulated with a window function and joined back on admission date. Each window partition
therefore holds at most one row per day, regardless of how many stays the patient has.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterward.functions.columns import flag
from afterward.operators.joins import lookup
from afterward.operators.labels import with_readmission_counts

# Default for days since last discharge when the patient has no prior discharge.
DEFAULT_DAYS_SINCE_LAST_STAY = 365


def with_prior_stay_stats(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Add ``previous_admissions`` and ``avg_previous_los`` over stays discharged before the admission day."""
    events = admissions.select(
        "patient_id",
        _day_after_discharge().alias("day"),
        F.lit(1).alias("previous_admissions"),
        *_weighted_los_columns(F.lit(1)),
    )
    aggregations = dict.fromkeys(["previous_admissions", "_days", "_measured"], F.sum)
    return (
        _join_totals_as_of_admission(stays, admissions, events, aggregations)
        .withColumn("previous_admissions", F.zeroifnull("previous_admissions"))
        .withColumn("avg_previous_los", F.try_divide("_days", "_measured"))
        .drop("_days", "_measured")
    )


def with_history(
    stays: DataFrame, admissions: DataFrame, readmissions: DataFrame
) -> DataFrame:
    """Add the count, length and recency of prior stays and the number of their readmission records.

    A prior stay with several readmission records counts once per record, and records are included regardless of
    their date. See ``with_point_in_time_history`` for counts that do not leak future events.
    """
    events = with_readmission_counts(admissions, readmissions).select(
        "patient_id",
        _day_after_discharge().alias("day"),
        F.col("weight").alias("_stays"),
        F.col("entries").alias("_returns"),
        F.col("length_of_stay").alias("_longest"),
        F.col("discharge_date").alias("_latest"),
        *_weighted_los_columns(F.col("weight")),
    )
    aggregations = {
        **dict.fromkeys(["_stays", "_returns", "_days", "_measured"], F.sum),
        "_longest": F.max,
        "_latest": F.max,
    }
    days_since_discharge = F.coalesce(
        F.datediff("admission_date", "_latest"), F.lit(DEFAULT_DAYS_SINCE_LAST_STAY)
    )
    return _join_totals_as_of_admission(stays, admissions, events, aggregations).select(
        *stays.columns,
        F.zeroifnull("_stays").alias("previous_admissions"),
        F.zeroifnull(F.try_divide("_days", "_measured")).alias("avg_previous_los"),
        F.zeroifnull("_longest").alias("max_previous_los"),
        days_since_discharge.alias("days_since_last_discharge"),
        *_readmission_history_columns(F.zeroifnull("_returns")),
    )


def with_point_in_time_history(
    stays: DataFrame, admissions: DataFrame, readmissions: DataFrame
) -> DataFrame:
    """Add counts of prior stays and their readmissions as of the admission date, excluding the current stay."""
    discharged_stays = admissions.filter(
        "patient_id IS NOT NULL AND discharge_date IS NOT NULL"
    )
    readmission_events = (
        readmissions.filter("readmission_date IS NOT NULL")
        .groupBy(
            F.col("original_admission_id").alias("admission_id"), "readmission_date"
        )
        .agg(F.count("*").alias("_returns"))
        .join(discharged_stays, "admission_id")
        .withColumn("day", F.greatest(_day_after_discharge(), "readmission_date"))
    )
    discharge_events = discharged_stays.withColumns(
        {"day": _day_after_discharge(), "_stays": F.lit(1)}
    )
    events = discharge_events.unionByName(readmission_events, allowMissingColumns=True)

    # A stay whose discharge precedes its admission would count its own events as history, so subtract them.
    self_counts_df = (
        events.filter("discharge_date < admission_date AND day <= admission_date")
        .groupBy("admission_id")
        .agg(
            F.sum("_stays").alias("_own_stays"), F.sum("_returns").alias("_own_returns")
        )
    )
    history_df = _join_totals_as_of_admission(
        stays, admissions, events, {"_stays": F.sum, "_returns": F.sum}
    )
    return history_df.join(self_counts_df, "admission_id", "left").select(
        *stays.columns,
        (F.zeroifnull("_stays") - F.zeroifnull("_own_stays")).alias(
            "previous_admissions"
        ),
        *_readmission_history_columns(
            F.zeroifnull("_returns") - F.zeroifnull("_own_returns")
        ),
    )


def _join_totals_as_of_admission(
    stays: DataFrame,
    admissions: DataFrame,
    events: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Join each stay to the aggregates of the patient's events whose ``day`` is on or before its admission date."""
    admission_days = admissions.selectExpr(
        "patient_id", "admission_date AS day", "true AS admitted"
    )
    daily_totals = (
        events.select("patient_id", "day", *aggregations)
        .unionByName(admission_days, allowMissingColumns=True)
        .filter("patient_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("patient_id", "day")
        .agg(
            F.max("admitted").alias("admitted"),
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()],
        )
    )
    window = (
        Window.partitionBy("patient_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = daily_totals.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggregations.items()}
    )
    totals_at_admission = running_totals.filter("admitted").select(
        "patient_id", F.col("day").alias("admission_date"), *aggregations
    )
    return lookup(stays, totals_at_admission, ["patient_id", "admission_date"])


def _day_after_discharge() -> Column:
    return F.date_add("discharge_date", 1)


def _weighted_los_columns(weight: Column) -> list[Column]:
    """Return the numerator and denominator columns for a weighted mean length of stay."""
    length_of_stay = F.col("length_of_stay").cast("double")
    return [
        (length_of_stay * weight).alias("_days"),
        F.when(length_of_stay.isNotNull(), weight).alias("_measured"),
    ]


def _readmission_history_columns(count: Column) -> list[Column]:
    return [
        count.alias("previous_readmissions"),
        flag(count > 0).alias("has_readmission_history"),
    ]
