"""Data quality validation and cleaning jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.draws import DEFAULT_SEED
from afterward.learning.isolation import with_anomaly_scores
from afterward.operators import cleaning, constraints, missing, outliers
from afterward.operators.cleaning_stages import clean_and_audit
from afterward.operators.joins import union_all
from afterward.sources.schemas import FORM_FIELDS, MEASURES
from afterward.sources.store import Outputs
from afterward.sources.tables import read_table, read_tables


def clean_hospital_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned copies of the seven hospital tables and return audit counts for each cleaning stage.

    Patients, stays and labs are repaired, then duplicate and orphan records are dropped. Each stage commits its
    tables on completion. The input is never modified and all repairs are deterministic, so the job is idempotent:
    a rerun produces the same tables and counts.
    """
    if output_dir and output_dir.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError(
            "the cleaned tables need a folder of their own, or a restart would clean them twice"
        )
    outputs = Outputs(spark, output_dir)
    return outputs.table("cleaning_counters").replace(
        clean_and_audit(read_tables(spark, data_dir), outputs.store)
    )


def row_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constraint violations that would prevent rows from loading, so they can be fixed upstream.

    Returns one row per table, ID, column and rule: 'not_null', 'allowed', 'range' or 'date_order'.
    """
    return constraints.find_row_violations(read_tables(spark, data_dir))


def key_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary and foreign key violations that would cause joins to duplicate or drop rows.

    A non-unique primary key is reported as 'duplicate', and a foreign key with no matching parent row as
    'dangling'.
    """
    return constraints.find_key_violations(read_tables(spark, data_dir))


def clean_patients(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repair patient records so that gender and insurance type are valid and no age is out of range.

    Missing values are sampled from fixed distributions so that imputation does not skew any group. ``had_issue``
    flags the rows that had invalid data.
    """
    repaired = cleaning.repair_patients(read_table(spark, data_dir, "patients"), seed)
    return repaired.drop("created_date", "age_replaced", "cells_filled")


def clean_admissions(
    spark: SparkSession, data_dir: str, length_after_swap: bool = False
) -> DataFrame:
    """Reconcile admission date, discharge date and length of stay.

    ``had_issue`` flags repaired stays, and ``dates_swapped`` flags those whose discharge preceded their admission.
    """
    return cleaning.repair_admissions(
        read_table(spark, data_dir, "admissions"), length_after_swap
    ).drop("created_date")


def clean_lab_results(
    spark: SparkSession,
    data_dir: str,
    ignore_case: bool = False,
    fill_missing_flags: bool = False,
) -> DataFrame:
    """Drop physiologically impossible lab values and recompute the low, high and normal flags.

    Reference ranges vary by laboratory, so each result is compared with the range on its own row.
    """
    labs = read_table(spark, data_dir, "lab_results")
    return cleaning.repair_lab_results(labs, ignore_case, fill_missing_flags).drop(
        "created_date"
    )


def dedup_clinical_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write diagnoses, prescriptions and procedures to avoid inflated counts.

    The record with the lowest ID is retained. The result lists those records, each with the number of duplicates
    dropped.
    """
    tables = read_tables(spark, data_dir, cleaning.DEDUPLICATION_KEYS)
    return cleaning.build_duplicate_report(
        Outputs(spark, output_dir).store(**cleaning.drop_duplicate_records(tables))
    )


def remove_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables without orphan records and report each dropped record with the reason.

    Dropping a stay with no patient cascades to its diagnoses, labs, prescriptions, procedures and readmissions.
    """
    outputs = Outputs(spark, output_dir)
    tables = read_tables(spark, data_dir)
    report = outputs.table("orphans").replace(cleaning.build_orphan_report(tables))
    outputs.store(**cleaning.drop_orphan_records(tables, report))
    return report


def lab_outlier_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = "iqr",
    threshold: float = outliers.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Report statistical outliers for each lab test, catching data entry errors that fixed limits miss.

    Values are checked by both IQR and z-score. Also writes the computed bounds and the lab results without the
    outliers flagged by ``method``.
    """
    if method not in outliers.METHODS:
        raise ValueError(
            f"the method must be one of {outliers.METHODS}, not {method!r}"
        )
    outputs = Outputs(spark, output_dir)
    labs = read_table(spark, data_dir, "lab_results")
    bounds = outputs.table("lab_limits").replace(outliers.lab_limits(labs, threshold))
    flagged_labs = outliers.flag_lab_outliers(labs, bounds)
    outputs.table("lab_results").replace(
        flagged_labs.filter(~F.col(f"by_{method}")).select(labs.columns)
    )
    lab_outliers = flagged_labs.filter("by_iqr OR by_zscore")
    return lab_outliers.select(
        "lab_id", "test_name", "test_value", "by_iqr", "by_zscore"
    ).distinct()


def isolation_outliers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute an anomaly score for each encounter and flag approximately the top 2% as outliers.

    Unlike univariate checks, this also detects unusual combinations of individually normal values.
    """
    measures = read_table(spark, data_dir, "encounters").select("patient_id", *MEASURES)
    scored = with_anomaly_scores(measures, "patient_id", MEASURES, seed=seed)
    return scored.select("patient_id", "anomaly_score", "is_outlier")


def missing_value_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each missing-value policy to the encounters table and union the results for comparison.

    'drop' keeps complete rows, 'impute' fills in medians and 'Unknown', and 'flag' lists each row's missing fields.
    """
    encounters = read_table(spark, data_dir, "encounters").select(
        "patient_id", *FORM_FIELDS, F.lit(None).cast("string").alias("missing_fields")
    )
    return union_all(
        apply_policy(encounters, list(FORM_FIELDS)).select(
            F.lit(policy).alias("policy"), "*"
        )
        for policy, apply_policy in missing.POLICIES.items()
    )


def stay_length_filter(
    spark: SparkSession,
    data_dir: str,
    min_days: int = outliers.MIN_STAY_DAYS,
    max_days: int = outliers.MAX_STAY_DAYS,
) -> DataFrame:
    """Filter out stays whose length is null or out of range, as they would distort a model."""
    stays = read_table(spark, data_dir, "admissions").drop("created_date")
    return outliers.filter_by_stay_length(stays, min_days, max_days)
