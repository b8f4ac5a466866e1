"""Analytical reports over the hospital tables.

The reports are defined over joins that fan out: one row per readmission record of a stay and, in the
per-stay report, one per combination of a stay's records. Instead of running those joins, each table is
aggregated separately and the fan-out is applied as a multiplier.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import nan_to_null, percent
from afterward.operators.history import with_prior_stay_stats
from afterward.operators.joins import has_key_skew, lookup, union_all
from afterward.operators.labels import (
    STAY_LABEL,
    join_readmission_labels,
    with_label,
    with_readmission_counts,
)
from afterward.operators.stay_features import (
    join_stay_summaries,
    diagnosis_counts,
    is_abnormal,
    lab_counts,
    aggregate_by_stay,
    join_patient_demographics,
)
from afterward.sources.tables import Tables

# Minimum number of cases for the readmission rate of a diagnosis or drug to be meaningful.
MIN_CASES = 10

# Maps each of the five per-stay record counts to the counts of its subsets.
COUNT_COLUMN_GROUPS = {
    "previous_admissions": (),
    "diagnosis_count": ("primary_diagnosis_count",),
    "lab_test_count": ("abnormal_lab_count",),
    "medication_count": (),
    "procedure_count": (),
}

# The columns that each data quality metric checks for nulls, by table.
QUALITY_METRICS = ("null_age", "null_gender", "null_insurance", "null_dates")
QUALITY_CHECKS = {
    "patients": {
        "null_age": ["age"],
        "null_gender": ["gender"],
        "null_insurance": ["insurance_type"],
    },
    "admissions": {
        "null_age": ["length_of_stay"],
        "null_dates": ["admission_date", "discharge_date"],
    },
    "diagnoses": {"null_age": ["icd_code"]},
}


def patient_summary(tables: Tables) -> DataFrame:
    """Report each patient's stays, readmissions and their rate, mean stay length, first admission and last discharge."""
    stay_length = F.col("length_of_stay").cast("double")
    weight = F.col("weight")
    totals = (
        with_readmission_counts(tables["admissions"], tables["readmissions"])
        .groupBy("patient_id")
        .agg(
            F.sum(weight).alias("total_admissions"),
            F.sum("entries").alias("total_readmissions"),
            (
                F.sum(stay_length * weight)
                / F.sum(F.when(stay_length.isNotNull(), weight))
            ).alias("avg_length_of_stay"),
            F.min("admission_date").alias("first_admission"),
            F.max("discharge_date").alias("last_discharge"),
        )
    )
    count_cols = ["total_admissions", "total_readmissions"]
    patients = tables["patients"].select(
        "patient_id", "age", "gender", "insurance_type"
    )
    rate = percent("total_readmissions", "total_admissions").alias("readmission_rate")
    summary = patients.join(totals, "patient_id", "left").fillna(0, count_cols)
    return summary.select(
        *patients.columns,
        *count_cols,
        rate,
        "avg_length_of_stay",
        "first_admission",
        "last_discharge",
    )


def build_labelled_stay_counts(tables: Tables) -> DataFrame:
    """Return the prior stay count, record counts by type, and label for each stay with a matching patient."""
    return with_label(_count_records_per_stay(tables), tables["readmissions"])


def multiplied_counts(tables: Tables) -> DataFrame:
    """Build the per-stay report with the fan-out of a flat join of all tables, one row per readmission record.

    Each count is multiplied by the stay's other non-zero record counts. Products that overflow 64 bits are
    null. Models should use ``build_labelled_stay_counts``.
    """
    stays = _count_records_per_stay(tables)
    fanout_counts = {
        count_col: _try_product(
            [
                count_col,
                *(
                    f"greatest({other_col}, 1)"
                    for other_col in COUNT_COLUMN_GROUPS
                    if other_col != total_col
                ),
            ]
        )
        for total_col, subset_cols in COUNT_COLUMN_GROUPS.items()
        for count_col in (total_col, *subset_cols)
    }
    stays = stays.withColumns(fanout_counts)
    readmissions = tables["readmissions"]
    if has_key_skew(readmissions, "original_admission_id"):
        labelled = lookup(
            join_readmission_labels(tables["admissions"], readmissions),
            stays,
            "admission_id",
            "inner",
        )
    else:
        # The stays are already partitioned by the join key, so a plain join shuffles only the readmissions.
        readmission_labels = readmissions.selectExpr(
            "original_admission_id AS admission_id", f"1 AS {STAY_LABEL}"
        )
        labelled = stays.join(readmission_labels, "admission_id", "left").fillna(
            0, [STAY_LABEL]
        )
    return labelled.select(*stays.columns, STAY_LABEL)


def high_risk_diagnoses(tables: Tables, min_cases: int = MIN_CASES) -> DataFrame:
    """Return diagnoses with at least ``min_cases`` cases, sorted by descending readmission rate."""
    totals = (
        _with_stay_weights(tables["diagnoses"], tables)
        .groupBy("icd_code", "diagnosis_description")
        .agg(
            F.sum("weight").alias("diagnosis_count"),
            F.sum("entries").alias("readmission_count"),
        )
    )
    return _rank_by_readmission_rate(
        totals.filter(F.col("diagnosis_count") >= min_cases), "diagnosis_count"
    )


def lab_risk_summary(tables: Tables) -> DataFrame:
    """Report each lab test's volume, value range, abnormal results and readmissions per 100 tested stays."""
    value = nan_to_null("test_value")
    per_stay_and_test = (
        tables["lab_results"]
        .groupBy("admission_id", "test_name")
        .agg(
            F.count("*").alias("rows"),
            F.count(value).alias("measured"),
            F.sum(value).alias("total"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.count_if(is_abnormal()).alias("abnormal"),
        )
    )
    totals = (
        _with_stay_weights(per_stay_and_test, tables)
        .groupBy("test_name")
        .agg(
            _weighted_sum("rows").alias("test_count"),
            F.try_divide(_weighted_sum("total"), _weighted_sum("measured")).alias(
                "avg_value"
            ),
            F.min("lowest").alias("min_value"),
            F.max("highest").alias("max_value"),
            _weighted_sum("abnormal").alias("abnormal_count"),
            _weighted_sum("rows", "entries").alias("readmission_count"),
            F.count("*").alias("stays"),
        )
    )
    return _rank_by_readmission_rate(totals, "stays").drop("stays")


def medication_risk_patterns(tables: Tables, min_cases: int = MIN_CASES) -> DataFrame:
    """Rank drugs prescribed in at least ``min_cases`` stays by readmissions per 100 such stays."""
    totals = (
        _with_stay_weights(
            tables["medications"].groupBy("admission_id", "medication_name").count(),
            tables,
        )
        .groupBy("medication_name")
        .agg(
            _weighted_sum("count").alias("prescription_count"),
            F.count("*").alias("unique_admissions"),
            _weighted_sum("count", "entries").alias("readmission_count"),
        )
    )
    return _rank_by_readmission_rate(
        totals.filter(F.col("unique_admissions") >= min_cases), "unique_admissions"
    )


def data_quality_summary(tables: Tables) -> DataFrame:
    """Report row counts and null counts for patients, admissions and diagnoses; see ``QUALITY_CHECKS``."""

    def summarize_table(table_name: str, checks: dict[str, list[str]]) -> DataFrame:
        null_conditions = {
            metric: " OR ".join(f"{name} IS NULL" for name in columns)
            for metric, columns in checks.items()
        }
        metric_exprs = [
            f"count_if({null_conditions.get(metric, 'false')}) AS {metric}"
            for metric in QUALITY_METRICS
        ]
        return tables[table_name].selectExpr(
            f"'{table_name}' AS table_name", "count(*) AS total_records", *metric_exprs
        )

    return union_all(
        summarize_table(table_name, checks)
        for table_name, checks in QUALITY_CHECKS.items()
    )


def _count_records_per_stay(tables: Tables) -> DataFrame:
    admissions = tables["admissions"]
    return join_stay_summaries(
        with_prior_stay_stats(
            join_patient_demographics(admissions, tables["patients"]), admissions
        ),
        aggregate_by_stay(tables["diagnoses"], *diagnosis_counts()),
        aggregate_by_stay(tables["lab_results"], *lab_counts()),
        aggregate_by_stay(
            tables["medications"], F.count("*").alias("medication_count")
        ),
        aggregate_by_stay(
            tables["stay_procedures"], F.count("*").alias("procedure_count")
        ),
    )


def _try_product(factors: list[str]) -> Column:
    """Return the product, or null on overflow. A pre-check in doubles is far cheaper than catching the overflow."""
    product_sql = " * ".join(factors)
    try_product_sql = reduce("try_multiply({}, {})".format, factors)
    return F.expr(f"CASE WHEN 1D * {product_sql} < 9.3e18 THEN {try_product_sql} END")


def _with_stay_weights(df: DataFrame, tables: Tables) -> DataFrame:
    """Add each stay's ``entries`` and ``weight``, dropping rows with no matching stay."""
    stays = with_readmission_counts(
        tables["admissions"].select("admission_id"), tables["readmissions"]
    )
    return lookup(df, stays, "admission_id", "inner")


def _weighted_sum(value_col: str, weight_col: str = "weight") -> Column:
    return F.sum(F.col(value_col) * F.col(weight_col))


def _rank_by_readmission_rate(totals: DataFrame, case_count_col: str) -> DataFrame:
    with_rate = totals.withColumn(
        "readmission_rate", percent("readmission_count", case_count_col)
    )
    return with_rate.orderBy(F.desc("readmission_rate"))
