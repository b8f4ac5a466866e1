"""Select and label the cohort of visits used for feature analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import flag
from afterward.operators.missing import split_columns_by_type
from afterward.operators.profiling import compute_column_counts

COHORT_LABEL = "readmitted_30_days"
OUTCOME = "readmitted"

# Age band excluded from the study.
EXCLUDED_AGE_BAND = "[0-10)"
# Outcome values that indicate a 30-day readmission, in the visit table and in CSV extracts respectively.
POSITIVE_OUTCOMES = ("<30", "YES")
POSITIVE_EXTRACT_OUTCOMES = ("<30",)

NON_FEATURE_COLUMNS = ("patient_id", OUTCOME, COHORT_LABEL)


def select_cohort(visits: DataFrame) -> DataFrame:
    """Return labelled visits, excluding patients under 10 and those with a null age."""
    renamed_df = visits.withColumnsRenamed(
        {"time_in_hospital": "length_of_stay", "number_diagnoses": "num_diagnoses"}
    )
    return with_cohort_label(
        renamed_df.filter(F.col("age") != EXCLUDED_AGE_BAND), POSITIVE_OUTCOMES
    )


def with_cohort_label(visits: DataFrame, positive_outcomes: Sequence[str]) -> DataFrame:
    """Derive the label from the outcome column, unless the label column already exists."""
    if COHORT_LABEL in visits.columns:
        return visits
    if OUTCOME not in visits.columns:
        raise ValueError(
            f"the study data has neither the label {COHORT_LABEL} nor the outcome {OUTCOME}"
        )
    return visits.withColumn(
        COHORT_LABEL, flag(F.col(OUTCOME).isin(*positive_outcomes))
    )


def get_cohort_features(cohort: DataFrame) -> tuple[list[str], list[str]]:
    """Return the cohort's numeric and categorical feature names."""
    return split_columns_by_type(
        cohort, [name for name in cohort.columns if name not in NON_FEATURE_COLUMNS]
    )


def screen_features(cohort: DataFrame) -> DataFrame:
    """Report each feature's type, missing count and distinct count, and flag constant features as ``dropped``."""
    numeric, categorical = get_cohort_features(cohort)
    return compute_column_counts(cohort, numeric + categorical).selectExpr(
        "feature",
        "if(is_numeric, 'numeric', 'categorical') AS kind",
        "missing_count",
        "unique_values",
        "unique_values <= 1 AS dropped",
    )
