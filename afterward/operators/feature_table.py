"""Build the wide table of stay features used for model training."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import flag
from afterward.operators import stay_features
from afterward.operators.history import with_history
from afterward.operators.joins import has_key_skew, lookup
from afterward.operators.labels import STAY_LABEL, join_readmission_labels
from afterward.operators.missing import UNKNOWN
from afterward.operators.splits import with_temporal_split
from afterward.sources.scratch import checkpointed
from afterward.sources.tables import Tables

SOURCE_TABLES = (
    "patients",
    "admissions",
    "diagnoses",
    "lab_results",
    "medications",
    "readmissions",
)

# Non-feature columns of the training table: row metadata, and columns that would leak the target.
METADATA_COLUMNS = (
    "admission_id",
    "patient_id",
    "admission_date",
    "discharge_date",
    "split",
)
TARGET_COLUMNS = (STAY_LABEL, "days_to_readmission")

# First column of each feature set. The training table orders features by the job that computes them.
FEATURE_SET_START_COLUMNS = {
    "base_features": "age",
    "admission_history": "previous_admissions",
    "diagnosis_features": "diagnosis_count",
    "lab_features": "lab_test_count",
    "medication_features": "medication_count",
    "derived_features": "admission_hour",
}

# The age risk score is the number of these thresholds that the patient's age exceeds.
AGE_RISK_THRESHOLDS = (50, 65, 75)

# Groups used to report feature importances. The remaining features are "ungrouped".
FEATURE_GROUPS = {
    "demographics": ("age", "gender", "insurance_type", "age_group", "age_risk_score"),
    "admission_characteristics": (
        "length_of_stay",
        "admission_type",
        "discharge_disposition",
        "long_stay",
        "weekend_admission",
        "weekend_discharge",
    ),
    "medical_history": (
        "previous_admissions",
        "avg_previous_los",
        "max_previous_los",
        "days_since_last_discharge",
        "previous_readmissions",
        "has_readmission_history",
    ),
    "diagnoses": (
        "diagnosis_count",
        "heart_failure",
        "diabetes",
        "hypertension",
        "copd",
        "kidney_disease",
        "dementia",
        "coronary_disease",
        "comorbidity_score",
    ),
    "lab_results": (
        "lab_test_count",
        "abnormal_lab_count",
        "abnormal_lab_percentage",
        "hemoglobin",
        "glucose",
        "creatinine",
        "low_hemoglobin",
        "high_glucose",
    ),
    "medications": (
        "medication_count",
        "unique_medications",
        "high_risk_meds",
        "on_insulin",
        "polypharmacy",
    ),
    "temporal": ("admission_season", "admission_month", "admission_quarter"),
    "risk_scores": (
        "comorbidity_risk",
        "age_los_interaction",
        "comorbidity_los_interaction",
    ),
}


def build_derived_columns() -> dict[str, Column]:
    """Build calendar features, risk scores, interactions and feature crosses over ``build_clinical_features``."""
    age = F.col("age").cast("bigint")
    length_of_stay = F.col("length_of_stay").cast("bigint")
    comorbidities = F.col("comorbidity_score")
    # Sum in integer tenths, so floating-point error cannot make equal risk scores differ.
    risk_tenths = (
        comorbidities * 20
        + F.col("diagnosis_count") * 5
        + F.col("abnormal_lab_count") * 3
    )
    return {
        "admission_hour": F.lit(0),
        "admission_month": F.month("admission_date"),
        "admission_quarter": F.quarter("admission_date"),
        "admission_day_of_year": F.dayofyear("admission_date"),
        "age_risk_score": sum(
            flag(age > threshold) for threshold in AGE_RISK_THRESHOLDS
        ),
        "comorbidity_risk": risk_tenths / 10,
        "age_los_interaction": age * length_of_stay,
        "comorbidity_los_interaction": comorbidities * length_of_stay,
        "previous_admissions_age": F.col("previous_admissions") * age,
        "age_insurance_combo": F.concat("age_group", F.lit("_"), "insurance_type"),
        "admission_discharge_combo": F.concat(
            "admission_type", F.lit("_"), "discharge_disposition"
        ),
    }


def build_clinical_features(tables: Tables) -> DataFrame:
    """Build base, history, diagnosis and lab features for each stay with a matching patient, preserving nulls."""
    admissions = tables["admissions"]
    stays = stay_features.base_features(admissions, tables["patients"])
    return stay_features.join_stay_summaries(
        with_history(stays, admissions, tables["readmissions"]),
        stay_features.summarize_diagnoses(tables["diagnoses"]),
        stay_features.summarize_labs(tables["lab_results"]),
    )


def fill_defaults(features: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0 and string nulls with 'Unknown'. Date columns are unchanged."""
    # Filling all columns would generate a method too large for the JVM to compile.
    nullable_columns = [field.name for field in features.schema if field.nullable]
    return features.fillna(0, nullable_columns).fillna(UNKNOWN, nullable_columns)


def build_split_labels(
    tables: Tables, test_share: float = 0.2, validation_share: float = 0.2
) -> DataFrame:
    """Return the readmission labels, admission date and temporal split of stays with a matching patient."""
    admissions = tables["admissions"]
    dates_df = stay_features.join_patient_demographics(
        admissions, tables["patients"]
    ).select("admission_id", "admission_date")
    labels_df = checkpointed(
        lookup(
            join_readmission_labels(admissions, tables["readmissions"]),
            dates_df,
            "admission_id",
            "inner",
        )
    )
    return with_temporal_split(
        labels_df, ["admission_id", "readmission_id"], test_share, validation_share
    )


def build_training_table(
    tables: Tables,
    test_share: float = 0.2,
    validation_share: float = 0.2,
    only: str | None = None,
) -> DataFrame:
    """Build the training table: all 65 columns with defaults filled in, plus ``split``.

    Each stay has one row per readmission record, or a single row if it has none.

    The split is assigned on the narrow label table, so the wide features are computed only once. They are already
    partitioned by stay, and are reshuffled only if the readmission records are skewed on the join key.

    ``only`` is a SQL predicate on the split. The matching range of admission IDs is pushed down to the source scans.
    """
    features = stay_features.join_stay_summaries(
        build_clinical_features(tables),
        stay_features.summarize_medications(tables["medications"]),
    )
    labels_df = build_split_labels(tables, test_share, validation_share).drop(
        "admission_date"
    )
    if only:
        labels_df = labels_df.filter(only)
        min_id, max_id = labels_df.select(
            F.min("admission_id"), F.max("admission_id")
        ).first()
        features = features.filter(F.col("admission_id").between(min_id, max_id))
    derived_columns = build_derived_columns()
    join_fn = (
        lookup
        if has_key_skew(tables["readmissions"], "original_admission_id")
        else DataFrame.join
    )
    joined_df = join_fn(labels_df, features, "admission_id", "inner").withColumns(
        derived_columns
    )
    return fill_defaults(
        joined_df.select(*features.columns, *TARGET_COLUMNS, *derived_columns, "split")
    )


def get_feature_sets(columns: Sequence[str]) -> dict[str, list[str]]:
    """Group the feature columns from ``build_training_table`` by the job that computes them."""
    features = [
        name for name in columns if name not in (*METADATA_COLUMNS, *TARGET_COLUMNS)
    ]
    bounds = [*map(features.index, FEATURE_SET_START_COLUMNS.values()), len(features)]
    return {
        name: features[start:end]
        for name, (start, end) in zip(FEATURE_SET_START_COLUMNS, pairwise(bounds))
    }


def feature_group(feature: Column) -> Column:
    """Map a feature name to its reporting group."""
    group_matches = [
        F.when(feature.isin(*members), group)
        for group, members in FEATURE_GROUPS.items()
    ]
    return F.coalesce(*group_matches, F.lit("ungrouped"))
