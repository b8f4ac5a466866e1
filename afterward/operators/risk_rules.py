"""Rule-based readmission risk scores, used as baselines that need no training.

Both formulas are summed in integer hundredths, so floating-point error cannot break ties between equal scores.
"""

from collections.abc import Callable, Mapping
from operator import eq, gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.operators.metrics import compute_low_cardinality_auc, count_by_class
from afterward.operators.ordering import with_row_number

# Additive rule for stays. Age and length of stay each add the risk of the highest threshold they exceed.
BASE_RISK = 0.12
AGE_RISKS = {75: 0.05, 65: 0.03}
INSURANCE_RISKS = {"Medicaid": 0.03, "Uninsured": 0.05}
STAY_LENGTH_RISKS = {7: 0.04, 3: 0.02}
RISK_PER_PRIOR_STAY = 0.02
MAX_RISK = 0.40

# Linear formula for encounters: (weight, reference value) per feature, plus an offset for male patients.
LINEAR_TERMS = {
    "age": (0.03, 50),
    "time_in_hospital": (0.1, 5),
    "num_lab_procedures": (0.02, 40),
    "num_medications": (0.05, 15),
    "number_diagnoses": (0.1, 4),
}
GENDER_TERMS = {"Male": 0.1}
# The linear formula's probability is the baseline plus a tenth of the score, clipped to these bounds.
TYPICAL_PROBABILITY = 0.1
MIN_PROBABILITY = 0.05
MAX_PROBABILITY = 0.9


def compute_rule_risk_scores(stays: DataFrame) -> DataFrame:
    """Return each stay's ids, dates, zero-based ``stay_ordinal`` per patient, and additive ``risk`` score."""
    stay_points = (
        _first_match("age", gt, AGE_RISKS)
        + _first_match("insurance_type", eq, INSURANCE_RISKS)
        + _first_match("length_of_stay", gt, STAY_LENGTH_RISKS)
    )
    scored = stays.select(
        "admission_id",
        "patient_id",
        "admission_date",
        "discharge_date",
        stay_points.alias("points"),
    )
    numbered = with_row_number(
        scored,
        [F.asc_nulls_last("admission_date"), "admission_id"],
        ["patient_id"],
        "stay_ordinal",
    )
    total_points = (
        F.col("points")
        + F.col("stay_ordinal") * _to_hundredths(RISK_PER_PRIOR_STAY)
        + _to_hundredths(BASE_RISK)
    )
    return numbered.withColumn(
        "risk", F.least(total_points / 100, F.lit(MAX_RISK))
    ).drop("points")


def backtest_by_month(scored_stays: DataFrame, label: str) -> DataFrame:
    """Compute the rule's mean ``risk``, the observed rate and the AUC for each discharge month."""
    discharged = scored_stays.filter("discharge_date IS NOT NULL").select(
        F.trunc("discharge_date", "month").alias("discharge_month"),
        F.col("risk").alias("score"),
        label,
    )
    stay_count = F.col("positives") + F.col("negatives")
    # Risks are multiples of 0.01, so a month has fewer than 100 distinct scores.
    monthly_metrics = compute_low_cardinality_auc(
        count_by_class(discharged, label, ["discharge_month", "score"]),
        ["discharge_month"],
        (F.sum(F.col("score") * stay_count) / F.sum(stay_count)).alias("mean_risk"),
    )
    observed_rate = (F.col("positives") / stay_count).alias("observed_rate")
    return monthly_metrics.select(
        "discharge_month",
        stay_count.alias("stays"),
        "positives",
        "mean_risk",
        observed_rate,
        "auc",
    )


def with_linear_risk(encounters: DataFrame) -> DataFrame:
    """Add the linear formula's ``risk_score`` and ``probability``; both are null if any numeric input is null."""
    points = _first_match("gender", eq, GENDER_TERMS)
    for name, (weight, reference_value) in LINEAR_TERMS.items():
        points += (F.col(name).cast("bigint") - reference_value) * _to_hundredths(
            weight
        )
    raw_probability = (points + 10 * _to_hundredths(TYPICAL_PROBABILITY)) / 1000
    probability = F.greatest(
        F.lit(MIN_PROBABILITY), F.least(raw_probability, F.lit(MAX_PROBABILITY))
    )
    return encounters.withColumns(
        {
            "risk_score": points / 100,
            "probability": F.when(points.isNotNull(), probability),
        }
    )


def _first_match(
    column: str, predicate: Callable, weights: Mapping[int | str, float]
) -> Column:
    """Return the weight, in hundredths, of the first key that the column matches, or 0 if none matches."""
    cases = [
        F.when(predicate(F.col(column), key), _to_hundredths(weight))
        for key, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0))


def _to_hundredths(value: float) -> int:
    return round(value * 100)
