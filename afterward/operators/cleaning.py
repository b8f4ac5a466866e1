"""Data cleaning for the raw hospital tables: value repair, deduplication and orphan removal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import holds, nan_to_null
from afterward.functions.draws import DEFAULT_SEED, uniform, weighted_choice
from afterward.operators.constraints import ALLOWED_RANGES, ALLOWED_VALUES
from afterward.operators.joins import lookup, union_all
from afterward.sources.schemas import STAY_FOREIGN_KEYS, get_primary_key
from afterward.sources.tables import Tables

# Out-of-range ages are imputed with the mean of the ages in this range.
TYPICAL_AGES = (18, 100)

# Sampling probabilities for imputing missing demographics.
IMPUTATION_DISTRIBUTIONS = {
    "gender": {"M": 0.48, "F": 0.52},
    "insurance_type": {
        "Medicare": 0.40,
        "Medicaid": 0.20,
        "Private": 0.35,
        "Uninsured": 0.05,
    },
}

# Inclusive range of plausible values for each lab test.
PLAUSIBLE_LAB_VALUES = {
    "Hemoglobin": (4, 20),
    "Creatinine": (0.1, 15),
    "BUN": (2, 150),
    "Glucose": (20, 800),
    "Sodium": (120, 160),
    "Potassium": (1.5, 8),
    "Chloride": (80, 120),
    "CO2": (10, 40),
}

# Rows that match on these columns are duplicates.
DEDUPLICATION_KEYS = {
    "diagnoses": ("admission_id", "icd_code"),
    "medications": ("admission_id", "medication_name", "dosage"),
    "stay_procedures": ("admission_id", "procedure_code", "procedure_date"),
}


def repair_patients(patients: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace out-of-range ages with the mean typical age, and impute missing gender and insurance type by sampling.

    Adds ``had_issue``, ``age_replaced`` and ``cells_filled``. A null age or an invalid gender is flagged as an
    issue but is not repaired.
    """
    age = F.col("age")
    mean_age = (
        patients.filter(age.between(*TYPICAL_AGES))
        .selectExpr("int(sum(age) div count(age))")
        .scalar()
    )
    is_valid_age = age.between(*ALLOWED_RANGES["age"])
    imputed_age = F.when(~is_valid_age, mean_age)
    is_valid = (
        is_valid_age
        & F.col("gender").isin(*ALLOWED_VALUES["gender"])
        & F.col("insurance_type").isNotNull()
    )
    imputed_cols = {
        name: F.coalesce(
            name, weighted_choice(weights, uniform(seed, name, "patient_id"))
        )
        for name, weights in IMPUTATION_DISTRIBUTIONS.items()
    }
    return patients.withColumns(
        {
            "age": F.coalesce(imputed_age, age),
            **imputed_cols,
            "had_issue": ~holds(is_valid),
            "age_replaced": imputed_age.isNotNull(),
            "cells_filled": sum(
                F.isnull(name).cast("int") for name in IMPUTATION_DISTRIBUTIONS
            ),
        }
    )


def repair_admissions(
    admissions: DataFrame, length_after_swap: bool = False
) -> DataFrame:
    """Swap reversed dates and recompute lengths of stay that are non-positive or inconsistent with the dates.

    Adds ``had_issue`` and ``dates_swapped``. The new length is computed from the original dates,
    so a swapped stay gets the minimum of one day, unless ``length_after_swap`` is set.
    """
    admission_date = F.col("admission_date")
    discharge_date = F.col("discharge_date")
    length = F.col("length_of_stay")
    days = F.datediff(discharge_date, admission_date)
    is_reversed = holds(days < 0)
    had_issue = holds(is_reversed | (length <= 0) | (length != days))
    computed_length = F.abs(days) if length_after_swap else days
    return admissions.withColumns(
        {
            "admission_date": F.when(is_reversed, discharge_date).otherwise(
                admission_date
            ),
            "discharge_date": F.when(is_reversed, admission_date).otherwise(
                discharge_date
            ),
            "length_of_stay": F.when(~had_issue, length)
            .when(computed_length < 1, 1)
            .otherwise(computed_length),
            "had_issue": had_issue,
            "dates_swapped": is_reversed,
        }
    )


def is_implausible_lab_value(ignore_case: bool = False) -> Column:
    """Return whether a lab value is outside its test's plausible range. False for tests with no defined range."""
    test_name = F.lower("test_name") if ignore_case else F.col("test_name")
    value = nan_to_null("test_value")
    range_checks = [
        F.when(
            test_name == (test.lower() if ignore_case else test),
            ~value.between(*bounds),
        )
        for test, bounds in PLAUSIBLE_LAB_VALUES.items()
    ]
    return F.coalesce(*range_checks, F.lit(False))


def repair_lab_results(
    labs: DataFrame, ignore_case: bool = False, fill_missing_flags: bool = False
) -> DataFrame:
    """Drop rows with implausible values and recompute ``abnormal_flag`` from each row's reference range.

    Adds ``flag_fixed``. The flag is unchanged if either bound is missing, and a null flag stays null
    unless ``fill_missing_flags`` is set. Also supports streaming DataFrames.
    """
    numeric_cols = {
        name: nan_to_null(name)
        for name in ("test_value", "reference_range_low", "reference_range_high")
    }
    value, low, high = numeric_cols.values()
    old_flag = F.col("abnormal_flag")
    should_recompute = (
        low.isNotNull() & high.isNotNull() & (old_flag.isNotNull() | fill_missing_flags)
    )
    new_flag = (
        F.when(~should_recompute, old_flag)
        .when(value < low, "L")
        .when(value > high, "H")
        .otherwise("N")
    )
    return labs.filter(~is_implausible_lab_value(ignore_case)).withColumns(
        {
            **numeric_cols,
            "abnormal_flag": new_flag,
            "flag_fixed": ~new_flag.eqNullSafe(old_flag),
        }
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest ``order_col``, and add ``duplicates_removed``.

    Map-side partial aggregation handles skew: even a key with a billion duplicates shuffles only
    one row per input partition.
    """
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order_col).alias("_first"),
        (F.count("*") - 1).alias("duplicates_removed"),
    )
    return aggregated.select("*", "_first.*").select(*df.columns, "duplicates_removed")


def drop_duplicate_records(tables: Tables) -> Tables:
    """Deduplicate diagnoses, medications and procedures, keeping the row with the smallest primary key."""
    return {
        name: deduplicate_keep_first(tables[name], keys, get_primary_key(name))
        for name, keys in DEDUPLICATION_KEYS.items()
    }


def build_duplicate_report(deduplicated: Tables) -> DataFrame:
    """Return the id and number of removed duplicates for each record kept by ``drop_duplicate_records``."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{get_primary_key(name)} AS row_id",
            "admission_id",
            "duplicates_removed",
        )
        for name, df in deduplicated.items()
    )


def filter_stays_with_patient(tables: Tables) -> DataFrame:
    """Return the stays that reference an existing patient."""
    return lookup(
        tables["admissions"],
        tables["patients"].select("patient_id"),
        "patient_id",
        "left_semi",
    )


def filter_records_by_stays(stays: DataFrame, tables: Tables) -> Tables:
    """Filter the five child tables to the rows that reference one of ``stays``."""
    return {
        name: lookup(
            tables[name],
            stays.select(F.col("admission_id").alias(foreign_key)),
            foreign_key,
            "left_semi",
        )
        for name, foreign_key in STAY_FOREIGN_KEYS.items()
    }


def drop_orphan_records(tables: Tables, report: DataFrame) -> Tables:
    """Drop the rows reported by ``build_orphan_report`` from admissions and its five child tables.

    Each table is anti-joined to just its orphaned foreign keys, so wide rows are only shuffled if there are many.
    """

    def drop_orphans(name: str, foreign_key: str) -> DataFrame:
        orphan_keys = report.filter(F.col("table_name") == name).select(
            F.col("parent_id").alias(foreign_key)
        )
        return lookup(
            tables[name].filter(F.isnotnull(foreign_key)),
            orphan_keys.distinct(),
            foreign_key,
            "left_anti",
        )

    return {
        name: drop_orphans(name, foreign_key)
        for name, foreign_key in {
            "admissions": "patient_id",
            **STAY_FOREIGN_KEYS,
        }.items()
    }


def build_orphan_report(tables: Tables) -> DataFrame:
    """Return the parent id, reason and row count for each id whose foreign keys do not resolve to a patient."""

    def select_keys(name: str, foreign_key: str) -> DataFrame:
        return tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"{get_primary_key(name)} AS row_id",
            f"{foreign_key} AS parent_id",
        )

    patients = tables["patients"].selectExpr(
        "patient_id AS parent_id", "true AS has_patient"
    )
    stays = lookup(select_keys("admissions", "patient_id"), patients, "parent_id")
    stay_status = stays.selectExpr(
        "row_id AS parent_id", "has_patient IS NOT NULL AS stay_kept"
    )
    child_rows = lookup(
        union_all(select_keys(*reference) for reference in STAY_FOREIGN_KEYS.items()),
        stay_status,
        "parent_id",
    )
    reason = F.when(F.isnull("stay_kept"), "no_stay").otherwise("stay_removed")
    orphans = [
        stays.filter("has_patient IS NULL")
        .withColumn("reason", F.lit("no_patient"))
        .drop("has_patient"),
        child_rows.filter("stay_kept IS NOT TRUE")
        .withColumn("reason", reason)
        .drop("stay_kept"),
    ]
    grouped = union_all(orphans).groupBy("table_name", "row_id", "parent_id", "reason")
    return grouped.agg(F.count("*").alias("rows_removed"))
