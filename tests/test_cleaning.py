"""Tests for cleaning rules with no SQL equivalent, their options, and the cleaning job's output."""

import math
from datetime import date

import pytest

from afterward.operators import cleaning
from afterward.operators.cleaning_stages import TABLE_ALIASES, clean_tables
from afterward.plans.cleaning import (
    clean_hospital_tables,
    clean_patients,
    lab_outlier_screen,
)
from afterward.sources.store import Outputs, VersionedTable
from afterward.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, frame, run_sql, run_named_query, to_pandas


def repair_patients_with_ages(spark, ages):
    rows = [
        {"patient_id": key, "age": age, "gender": "F", "insurance_type": ""}
        for key, age in enumerate(ages)
    ]
    return (
        cleaning.repair_patients(frame(spark, "patients", rows))
        .orderBy("patient_id")
        .collect()
    )


def test_invalid_ages_are_replaced_with_mean_of_typical_ages(spark):
    repaired = repair_patients_with_ages(spark, [40, 61, -5, 130, None, 110])
    assert [row.age for row in repaired] == [40, 61, 50, 50, None, 110]
    assert [row.had_issue for row in repaired] == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]


def test_invalid_ages_are_unchanged_without_typical_ages(spark):
    assert [
        (row.age, row.age_replaced)
        for row in repair_patients_with_ages(spark, [5, 130])
    ] == [(5, False), (130, False)]


def test_only_missing_demographics_are_imputed(spark, awkward_dir):
    before = (
        to_pandas(read_table(spark, awkward_dir, "patients"))
        .set_index("patient_id")
        .sort_index()
    )
    after = (
        to_pandas(clean_patients(spark, awkward_dir))
        .set_index("patient_id")
        .sort_index()
    )
    for name, distribution in cleaning.IMPUTATION_DISTRIBUTIONS.items():
        missing = before[name].isna()
        assert after[name][~missing].equals(before[name][~missing])
        assert missing.any() and after[name][missing].isin(distribution).all()


def test_imputation_samples_distributions_independently_regardless_of_partitioning(
    spark,
):
    num_rows = 20_000
    null_exprs = [
        f"string(NULL) AS {name}" for name in cleaning.IMPUTATION_DISTRIBUTIONS
    ]
    patients_df = spark.range(num_rows).selectExpr(
        "id AS patient_id", "50 AS age", *null_exprs
    )
    imputed_df = cleaning.repair_patients(patients_df)
    for (gender, insurance), count in (
        to_pandas(imputed_df).value_counts(["gender", "insurance_type"]).items()
    ):
        probability = (
            cleaning.IMPUTATION_DISTRIBUTIONS["gender"][gender]
            * cleaning.IMPUTATION_DISTRIBUTIONS["insurance_type"][insurance]
        )
        assert abs(count - num_rows * probability) < 4 * math.sqrt(
            num_rows * probability
        )
    assert_same_rows(cleaning.repair_patients(patients_df.repartition(3)), imputed_df)


@pytest.mark.parametrize(("length_after_swap", "length"), [(False, 1), (True, 6)])
def test_length_of_stay_with_swapped_dates(spark, length_after_swap, length):
    stay = {
        "admission_id": 1,
        "admission_date": date(2023, 3, 10),
        "discharge_date": date(2023, 3, 4),
    }
    (repaired,) = cleaning.repair_admissions(
        frame(spark, "admissions", [stay]), length_after_swap
    ).collect()
    assert (repaired.admission_date, repaired.length_of_stay) == (
        date(2023, 3, 4),
        length,
    )


def test_lab_options_ignore_case_and_fill_missing_flags(spark):
    glucose = {
        "test_name": "glucose",
        "reference_range_low": 70.0,
        "reference_range_high": 180.0,
    }
    labs = frame(
        spark,
        "lab_results",
        [glucose | {"test_value": value} for value in (800.0, 801.0)],
    )

    def collect_flags(**options):
        return dict(
            cleaning.repair_lab_results(labs, **options)
            .select("test_value", "abnormal_flag")
            .collect()
        )

    assert collect_flags() == {800: None, 801: None}
    assert collect_flags(ignore_case=True, fill_missing_flags=True) == {800: "H"}


def test_interrupted_job_keeps_finished_stages_and_completes_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_replace = VersionedTable.replace

    def fail_on_lab_results(table, df):
        if table.location.endswith("lab_results"):
            raise InterruptedError
        return original_replace(table, df)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(VersionedTable, "replace", fail_on_lab_results)
        clean_hospital_tables(spark, awkward_dir, str(tmp_path))
    assert (
        read_table(spark, str(tmp_path), "admissions")
        .where("discharge_date < admission_date")
        .isEmpty()
    )

    metrics_df = clean_hospital_tables(spark, awkward_dir, str(tmp_path))
    assert_same_rows(metrics_df, run_named_query(awkward_dir, "clean_hospital_tables"))

    counts = dict(metrics_df.select("metric", "count").collect())
    raw = read_tables(spark, awkward_dir)
    stored = read_tables(spark, str(tmp_path))
    for name, expected in clean_tables(raw).items():
        assert_same_rows(stored[name], expected)
        suffix = f"_{TABLE_ALIASES.get(name, name)}_removed"
        num_removed = sum(
            count for metric, count in counts.items() if metric.endswith(suffix)
        )
        num_removed += counts["outliers_removed"] if name == "lab_results" else 0
        assert stored[name].count() == raw[name].count() - num_removed
    assert cleaning.build_orphan_report(stored).isEmpty()
    assert (
        cleaning.build_duplicate_report(cleaning.drop_duplicate_records(stored))
        .where("duplicates_removed > 0")
        .isEmpty()
    )


def test_cleaning_rejects_overwriting_input_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of their own"):
        clean_hospital_tables(spark, str(tmp_path), f"{tmp_path}/")


def test_lab_screen_removes_exactly_the_outliers_of_selected_method(
    spark, awkward_dir, tmp_path
):
    outliers = to_pandas(
        lab_outlier_screen(spark, awkward_dir, str(tmp_path), method="zscore")
    ).query("by_zscore")
    input_ids = (
        run_sql(awkward_dir, "SELECT lab_id FROM lab_results").to_pandas().lab_id
    )
    output_ids = to_pandas(
        Outputs(spark, str(tmp_path)).table("lab_results").read()
    ).lab_id
    assert sorted(output_ids) == sorted(input_ids[~input_ids.isin(outliers.lab_id)])
