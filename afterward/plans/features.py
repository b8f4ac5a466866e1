"""Jobs that compute stay-level features and rule-based risk scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.operators import (
    feature_table,
    history,
    labels,
    profiling,
    risk_rules,
    stay_features,
)
from afterward.operators.splits import TRAIN
from afterward.session import run_concurrently
from afterward.sources.csv_files import write_csv
from afterward.sources.store import Outputs
from afterward.sources.tables import read_table, read_tables


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demographic, length-of-stay and calendar features for each stay."""
    return stay_features.base_features(
        **read_tables(spark, data_dir, ["admissions", "patients"])
    )


def admission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patient's stays that ended before each admission, since prior utilization predicts readmission."""
    tables = read_tables(spark, data_dir, ["admissions", "readmissions"])
    return history.with_history(
        _select_admission_events(tables["admissions"]), **tables
    ).drop("patient_id", "admission_date")


def point_in_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prior stays and readmissions known as of each admission date.

    This prevents data leakage: the counts use only information that would be available at inference time.
    """
    tables = read_tables(spark, data_dir, ["admissions", "readmissions"])
    history_features = history.with_point_in_time_history(
        _select_admission_events(tables["admissions"]), **tables
    )
    return history_features.drop("patient_id", "admission_date")


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diagnosis counts, chronic condition flags and a comorbidity score for each stay."""
    return _join_summary_to_stays(
        spark,
        data_dir,
        stay_features.summarize_diagnoses(read_table(spark, data_dir, "diagnoses")),
    )


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and abnormal lab counts, the maximum of each key test and warning flags for each stay."""
    return _join_summary_to_stays(
        spark,
        data_dir,
        stay_features.summarize_labs(read_table(spark, data_dir, "lab_results")),
    )


def latest_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's latest key lab values, which reflect condition at discharge better than the maximums do."""
    labs = read_table(spark, data_dir, "lab_results")
    return _join_summary_to_stays(
        spark, data_dir, stay_features.summarize_latest_labs(labs)
    )


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's medication counts and flags for drugs that need close monitoring after discharge."""
    medications = read_table(spark, data_dir, "medications")
    return _join_summary_to_stays(
        spark, data_dir, stay_features.summarize_medications(medications)
    )


def readmission_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the target label for each stay from the readmissions table.

    Each stay gets one positive row per matching readmission record, or a single negative row if there is none.
    """
    tables = read_tables(spark, data_dir, ["admissions", "readmissions"])
    return labels.join_readmission_labels(
        tables["admissions"], tables["readmissions"]
    ).drop("readmission_id")


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stay's calendar features, scores, interaction terms and feature crosses for linear models.

    Missing numeric values are filled with 0 and missing strings with 'Unknown'.
    """
    tables = read_tables(
        spark,
        data_dir,
        ["admissions", "patients", "diagnoses", "lab_results", "readmissions"],
    )
    derived_columns = feature_table.build_derived_columns()
    features = feature_table.build_clinical_features(tables).withColumns(
        derived_columns
    )
    return feature_table.fill_defaults(
        features.select("admission_id", *derived_columns)
    )


def build_training_dataset(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    validation_share: float = 0.2,
) -> DataFrame:
    """Join all stay features and the label into one table, with nulls filled and a ``split`` column.

    The split is temporal, with the oldest stays for training and the newest for testing, because a model always
    scores stays that are later than its training data.
    """
    tables = read_tables(spark, data_dir, feature_table.SOURCE_TABLES)
    return feature_table.build_training_table(tables, test_share, validation_share)


def export_training_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table, export each split as CSV, and return each split's row count and positive rate.

    A feature profile of the training split is written alongside the splits as ``feature_summary.csv``.
    """
    outputs = Outputs(spark, output_dir)
    dataset = outputs.table("training_dataset").replace(
        build_training_dataset(spark, data_dir)
    )
    write_tasks = [
        partial(
            write_csv,
            dataset.filter(F.col("split") == split).drop("split"),
            outputs.path(f"{split}.csv"),
        )
        for split in ("train", "validation", "test")
    ]

    def write_profile() -> str:
        profile = profiling.build_feature_profile(
            dataset.filter(TRAIN).drop(*feature_table.METADATA_COLUMNS)
        )
        return write_csv(profile, outputs.path("feature_summary.csv"))

    run_concurrently(spark, [*write_tasks, write_profile])
    by_split = dataset.groupBy("split")
    return by_split.agg(
        F.count("*").alias("row_count"), F.avg(labels.STAY_LABEL).alias("positive_rate")
    )


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based risk score for each stay, simple enough to calculate at the bedside.

    Age, insurance type, length of stay and prior stays each add a few percentage points. See
    ``rule_score_backtest`` for its performance.
    """
    stays = stay_features.join_patient_demographics(
        **read_tables(spark, data_dir, ["admissions", "patients"])
    )
    return risk_rules.compute_rule_risk_scores(stays).select(
        "admission_id", "patient_id", "stay_ordinal", "risk"
    )


def linear_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fixed-weight linear risk score for each encounter, as a baseline for trained models."""
    scored = risk_rules.with_linear_risk(read_table(spark, data_dir, "encounters"))
    return scored.select("patient_id", "risk_score", "probability")


def _select_admission_events(admissions: DataFrame) -> DataFrame:
    return admissions.select("admission_id", "patient_id", "admission_date")


def _join_summary_to_stays(
    spark: SparkSession, data_dir: str, summary: DataFrame
) -> DataFrame:
    return stay_features.join_stay_summaries(
        read_table(spark, data_dir, "admissions").select("admission_id"), summary
    )
