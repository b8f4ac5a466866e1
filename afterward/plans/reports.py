"""Reporting jobs for patients, stays, diagnoses, labs and medications."""

from pyspark.sql import DataFrame, SparkSession

from afterward.operators import reports, returns
from afterward.operators.joins import union_all
from afterward.sources.tables import read_table, read_tables

# Maps each view name to its report function and readmission count column.
VIEWS = {
    "patient_summary": (reports.patient_summary, "total_readmissions"),
    "admission_features": (reports.multiplied_counts, "readmission_30_day"),
    "high_risk_diagnoses": (reports.high_risk_diagnoses, "readmission_count"),
    "lab_risk_summary": (reports.lab_risk_summary, "readmission_count"),
    "medication_risk_patterns": (reports.medication_risk_patterns, "readmission_count"),
    "data_quality_summary": (reports.data_quality_summary, None),
}


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace a temporary view for each of the six reports.

    Queries each view as a sanity check and returns its row count, column count and readmission total.
    """

    def summarize_view(view_name: str, readmission_col: str | None) -> DataFrame:
        total_expr = (
            f"coalesce(sum({readmission_col}), 0)"
            if readmission_col
            else "bigint(NULL)"
        )
        return spark.sql(
            f"SELECT '{view_name}' AS view_name, count(*) AS row_count, {len(spark.table(view_name).columns)} AS column_count, "
            f"{total_expr} AS readmission_total FROM {view_name}"
        )

    tables = read_tables(spark, data_dir)
    for view_name, (build_report, _) in VIEWS.items():
        build_report(tables).createOrReplaceTempView(view_name)
    return union_all(
        summarize_view(view_name, readmission_col)
        for view_name, (_, readmission_col) in VIEWS.items()
    )


def query_reports(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement against the six report views and the seven hospital tables."""
    publish_report_views(spark, data_dir)
    for name, df in read_tables(spark, data_dir).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hospital stays and readmissions per patient.

    Includes patients with no stays. A stay is counted once per matching row in the readmissions table.
    """
    return reports.patient_summary(
        read_tables(spark, data_dir, ["patients", "admissions", "readmissions"])
    )


def admission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stay counts matching a flat join of all related records, for consumers that depend on them.

    These counts are inflated by join fan-out; use ``admission_true_counts`` for the actual counts.
    """
    return reports.multiplied_counts(read_tables(spark, data_dir))


def admission_true_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior stay count, record counts and label for each stay with a matching patient.

    The stay models are trained on this table.
    """
    return reports.build_labelled_stay_counts(read_tables(spark, data_dir))


def high_risk_diagnoses(
    spark: SparkSession, data_dir: str, min_cases: int = reports.MIN_CASES
) -> DataFrame:
    """Report the diagnoses with the highest readmission rates, excluding those with too few cases."""
    tables = read_tables(spark, data_dir, ["diagnoses", "admissions", "readmissions"])
    return reports.high_risk_diagnoses(tables, min_cases)


def lab_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the results and readmission rate for each lab test.

    The rate divides lab rows of readmitted stays by distinct stays, so it can exceed 100% for repeated tests.
    """
    return reports.lab_risk_summary(
        read_tables(spark, data_dir, ["lab_results", "admissions", "readmissions"])
    )


def medication_risk_patterns(
    spark: SparkSession, data_dir: str, min_cases: int = reports.MIN_CASES
) -> DataFrame:
    """Report the medications with the highest readmission rates, excluding those with too few stays.

    The rate divides prescriptions of readmitted stays by distinct stays, so it can exceed 100%.
    """
    tables = read_tables(spark, data_dir, ["medications", "admissions", "readmissions"])
    return reports.medication_risk_patterns(tables, min_cases)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the completeness of the patients, admissions and diagnoses tables before cleaning.

    All three share one output schema: ``null_age`` counts missing lengths of stay for admissions and missing codes
    for diagnoses.
    """
    return reports.data_quality_summary(
        read_tables(spark, data_dir, reports.QUALITY_CHECKS)
    )


def derive_readmissions(
    spark: SparkSession,
    data_dir: str,
    within_days: int = returns.READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Derive readmissions from admissions to cross-check the manually maintained readmissions table.

    Returns one row per stay followed by a readmission within ``within_days`` days, identifying the first such
    readmission.
    """
    admissions_df = read_table(spark, data_dir, "admissions")
    return returns.find_first_readmissions(admissions_df, admissions_df, within_days)


def readmission_chains(
    spark: SparkSession,
    data_dir: str,
    within_days: int = returns.READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Return the length, end and duration of the chain of consecutive readmissions following each stay.

    Long chains indicate repeated unsuccessful discharges. Stays with missing or reversed dates are excluded.
    """
    return returns.build_readmission_chains(
        read_table(spark, data_dir, "admissions"), within_days
    )
