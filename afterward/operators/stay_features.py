"""Stay-level feature engineering.

Diagnoses, labs and prescriptions are aggregated to one row per stay before any join, so map-side partial
aggregation handles skewed stays and all joins are one-to-one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import any_flag, flag, nan_to_null, percent
from afterward.operators.joins import lookup

# Admission and patient columns, in report order.
STAY_DETAIL_COLUMNS = (
    "admission_id",
    "patient_id",
    "age",
    "gender",
    "insurance_type",
    "admission_date",
    "discharge_date",
    "length_of_stay",
    "admission_type",
    "discharge_disposition",
)
STAY_CATEGORICAL_COLUMNS = (
    "gender",
    "insurance_type",
    "admission_type",
    "discharge_disposition",
)

# Exclusive upper bound of each age group; the default is Elderly.
AGE_GROUPS = {"Young": 30, "Middle": 50, "Senior": 70}
# Months in each season; the default is Fall.
SEASONS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
LONG_STAY_DAYS = 7

# ICD-10 categories of the chronic conditions. All but coronary disease count as comorbidities.
CONDITION_CODES = {
    "heart_failure": "I50",
    "diabetes": "E11",
    "hypertension": "I10",
    "copd": "J44",
    "kidney_disease": "N18",
    "dementia": "F03",
    "coronary_disease": "I25",
}
COMORBIDITIES = tuple(name for name in CONDITION_CODES if name != "coronary_disease")

# Lab tests used as features, and warning thresholds as (test, low, high). Values outside [low, high] are flagged.
KEY_LAB_TESTS = (
    "hemoglobin",
    "glucose",
    "creatinine",
    "sodium",
    "potassium",
    "bun",
    "wbc_count",
)
LAB_WARNING_THRESHOLDS = {
    "low_hemoglobin": ("hemoglobin", 12, float("inf")),
    "high_glucose": ("glucose", float("-inf"), 180),
    "high_creatinine": ("creatinine", float("-inf"), 1.2),
    "abnormal_wbc": ("wbc_count", 4, 11),
}

# Drug lists used to derive the medication flags.
HIGH_RISK_DRUGS = ("Warfarin", "Insulin")
DIURETICS = ("Furosemide",)
STEROIDS = ("Prednisone",)
POLYPHARMACY_THRESHOLD = 5


def join_patient_demographics(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Join patient demographics to stays, dropping stays with no matching patient."""
    demographics = patients.select("patient_id", "age", "gender", "insurance_type")
    return lookup(admissions, demographics, "patient_id", "inner").select(
        *STAY_DETAIL_COLUMNS
    )


def base_features(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Build demographic, age group, long-stay, weekend and season features. Nulls fall into the last bucket."""
    age_group = F.coalesce(
        *[F.when(F.col("age") < upper, name) for name, upper in AGE_GROUPS.items()],
        F.lit("Elderly"),
    )
    month = F.month("admission_date")
    season = F.coalesce(
        *[F.when(month.isin(*months), name) for name, months in SEASONS.items()],
        F.lit("Fall"),
    )
    return join_patient_demographics(admissions, patients).select(
        "admission_id",
        "patient_id",
        "age",
        age_group.alias("age_group"),
        "gender",
        "insurance_type",
        "admission_date",
        "discharge_date",
        "length_of_stay",
        flag(F.col("length_of_stay") > LONG_STAY_DAYS).alias("long_stay"),
        "admission_type",
        "discharge_disposition",
        flag(F.weekday("admission_date") >= 5).alias("weekend_admission"),
        flag(F.weekday("discharge_date") >= 5).alias("weekend_discharge"),
        season.alias("admission_season"),
    )


def diagnosis_counts() -> list[Column]:
    """Return aggregate expressions for the total and primary diagnosis counts."""
    return [
        F.count("*").alias("diagnosis_count"),
        F.count_if("primary_diagnosis").alias("primary_diagnosis_count"),
    ]


def is_abnormal() -> Column:
    """Return a predicate matching results that the laboratory flagged as low or high."""
    return F.col("abnormal_flag").isin("L", "H")


def lab_counts() -> list[Column]:
    """Return aggregate expressions for the total and abnormal lab result counts."""
    return [
        F.count("*").alias("lab_test_count"),
        F.count_if(is_abnormal()).alias("abnormal_lab_count"),
    ]


def summarize_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Aggregate diagnoses by stay into counts, chronic condition flags and a comorbidity score."""
    icd_code = F.col("icd_code")
    condition_flags = [
        any_flag(
            icd_code.startswith(category) | icd_code.startswith(category.lower())
        ).alias(name)
        for name, category in CONDITION_CODES.items()
    ]
    summary = aggregate_by_stay(diagnoses, *diagnosis_counts(), *condition_flags)
    return summary.withColumn("comorbidity_score", sum(map(F.col, COMORBIDITIES)))


def summarize_labs(labs: DataFrame) -> DataFrame:
    """Aggregate labs by stay into counts, the maximum of each key test and warning flags. Supports streaming."""
    test_name = F.col("test_name")
    test_value = nan_to_null("test_value")
    values_by_test = {
        test: F.when(test_name == test, test_value) for test in KEY_LAB_TESTS
    }
    max_values = [F.max(values_by_test[test]).alias(test) for test in KEY_LAB_TESTS]
    warning_flags = [
        any_flag(~values_by_test[test].between(low, high)).alias(warning)
        for warning, (test, low, high) in LAB_WARNING_THRESHOLDS.items()
    ]
    return aggregate_by_stay(labs, *lab_counts(), *max_values, *warning_flags).select(
        "admission_id",
        "lab_test_count",
        "abnormal_lab_count",
        percent("abnormal_lab_count", "lab_test_count").alias(
            "abnormal_lab_percentage"
        ),
        *KEY_LAB_TESTS,
        *LAB_WARNING_THRESHOLDS,
    )


def summarize_latest_labs(labs: DataFrame) -> DataFrame:
    """Return the latest value of each key test per stay. Null dates rank oldest; the highest lab ID breaks ties."""
    test_name = F.col("test_name")
    valid_labs = labs.filter(
        test_name.isin(*KEY_LAB_TESTS) & nan_to_null("test_value").isNotNull()
    )
    reading = F.struct("test_date", "lab_id", "test_value")
    return aggregate_by_stay(
        valid_labs,
        *[
            F.max(F.when(test_name == test, reading)).test_value.alias(test)
            for test in KEY_LAB_TESTS
        ],
    )


def summarize_medications(medications: DataFrame) -> DataFrame:
    """Aggregate prescriptions by stay into counts, drug risk flags and a polypharmacy flag."""
    medication_name = F.col("medication_name")
    summary = aggregate_by_stay(
        medications.groupBy("admission_id", "medication_name").count(),
        F.sum("count").alias("medication_count"),
        F.count(medication_name).alias("unique_medications"),
        any_flag(medication_name.isin(*HIGH_RISK_DRUGS)).alias("high_risk_meds"),
        any_flag(medication_name.rlike("(?i)insulin")).alias("on_insulin"),
        any_flag(medication_name.isin(*DIURETICS)).alias("on_diuretics"),
        any_flag(medication_name.isin(*STEROIDS)).alias("on_steroids"),
    )
    return summary.withColumn(
        "polypharmacy", flag(F.col("unique_medications") >= POLYPHARMACY_THRESHOLD)
    )


def aggregate_by_stay(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per stay, excluding rows with a null ``admission_id``."""
    return (
        df.filter("admission_id IS NOT NULL").groupBy("admission_id").agg(*aggregates)
    )


def join_stay_summaries(
    stays: DataFrame,
    *summaries: DataFrame,
    nullable_columns: Sequence[str] = KEY_LAB_TESTS
) -> DataFrame:
    """Left join per-stay summaries to stays, filling null summary values with 0 except in ``nullable_columns``."""
    zero_fill_columns = []
    for summary in summaries:
        stays = stays.join(summary, "admission_id", "left")
        zero_fill_columns += [
            name
            for name in summary.columns
            if name not in ("admission_id", *nullable_columns)
        ]
    return stays.fillna(0, zero_fill_columns)
