"""CSV files round-trip exactly, and loading quarantines invalid rows instead of dropping them."""

import logging

import pytest

from afterward.operators.constraints import ConstraintError
from afterward.plans import loading
from afterward.plans.features import export_training_dataset
from afterward.sources.csv_files import read_csv, write_csv
from afterward.sources.schemas import HOSPITAL_SCHEMAS, SCHEMAS
from afterward.sources.store import Outputs
from afterward.sources.tables import read_table, create_small_dataframe
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_input_file,
    run_named_query,
)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic edge-case strings.
    strings = [
        *EDGE_CASE_STRINGS,
        None,
        '\\"',
        "a\rb",
        '""',
        '"',
        "\x00",
        "﻿x",
        "#x",
        "\\N",
        "\t",
        ' "a" ',
        "007",
    ]
    strings.append("x" * 50_000)
    df = create_small_dataframe(
        spark,
        [(text, key, text) for key, text in enumerate(strings)],
        "a string, id int, z string",
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), dict(df.dtypes), keep_empty_text=True), df
    )


def test_csv_round_trip_preserves_typed_values(spark, awkward_dir, tmp_path):
    labs = read_table(spark, awkward_dir, "lab_results")
    write_csv(labs, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), SCHEMAS["lab_results"], keep_empty_text=True),
        labs,
    )


def test_csv_load_applies_defaults_quarantines_invalid_rows_and_is_idempotent(
    spark, tmp_path
):
    for name, schema in HOSPITAL_SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(",".join(schema) + "\n")
    # Synthetic patients, with CRLF line endings and a column order that differs from the schema.
    (tmp_path / "patients.csv").write_bytes(
        b"age,patient_id,zip_code,gender,insurance_type\r\n"
        b"40,1,00501,F,Private\r\n40,1,00501,F,Private\r\n130,2,,X,Private\r\nforty,3,,M,Private\r\n"
    )
    (tmp_path / "diagnoses.csv").write_text(
        'diagnosis_id,admission_id,icd_code,diagnosis_description\n1,1,I10,""\n'
    )
    outputs = Outputs(spark, str(tmp_path / "tables"))

    for _ in range(2):
        report = loading.load_csv_delivery(spark, str(tmp_path), outputs.location)
        counts_by_table = {name: counts for name, *counts in report.collect()}
        assert counts_by_table["patients"] == [4, 1, 2, 1]
        assert counts_by_table["admissions"] == [0, 0, 0, 0]

    (patient,) = read_table(spark, outputs.location, "patients").collect()
    assert (patient.patient_id, patient.zip_code, patient.created_date is None) == (
        1,
        "00501",
        False,
    )
    (diagnosis,) = read_table(spark, outputs.location, "diagnoses").collect()
    assert (diagnosis.diagnosis_description, diagnosis.primary_diagnosis) == ("", False)

    invalid_row, malformed_row = (
        outputs.table("quarantine/patients").read().orderBy("patient_id").collect()
    )
    assert invalid_row.broken_rules == [("age", "range"), ("gender", "allowed")]
    assert ("unparsed_line", "type") in malformed_row.broken_rules
    assert "forty" in malformed_row.unparsed_line


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_encounter_load_fails_on_duplicate_or_null_key_and_writes_nothing(
    spark, tmp_path, keys
):
    append_input_file(
        tmp_path,
        "encounters",
        make_arrow_table("encounters", [{"patient_id": key} for key in keys]),
    )
    with pytest.raises(ConstraintError, match="patient_id"):
        loading.load_encounter_table(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_encounter_load_fails_on_missing_column(spark, tmp_path):
    append_input_file(
        tmp_path,
        "encounters",
        make_arrow_table("encounters", [{"patient_id": 1}]).drop_columns("race"),
    )
    with pytest.raises(ConstraintError, match="race is absent"):
        loading.load_encounter_table(spark, str(tmp_path))


def test_study_data_loads_from_first_available_source(
    spark, small_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "afterward")

    def load():
        return loading.load_study_data(spark, small_dir, str(tmp_path))

    assert_same_rows(load(), run_named_query(small_dir, "analysis_cohort"))
    (tmp_path / "cleaned_data.csv").write_text("patient_id,readmitted\n1,<30\n2,YES\n")
    assert load().collect() == [(1, "<30", 1), (2, "YES", 0)]
    (tmp_path / "engineered_features.csv").write_text(
        "risk,readmitted_30_days\n0.5,1\n"
    )
    assert load().collect() == [(0.5, 1)]
    assert "engineered_features.csv" in caplog.messages[-1]


def test_invalid_extract_raises_instead_of_falling_back(spark, small_dir, tmp_path):
    (tmp_path / "cleaned_data.csv").write_text("patient_id,readmitted\nnobody,<30\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        loading.load_study_data(spark, small_dir, str(tmp_path)).collect()
    (tmp_path / "engineered_features.csv").write_text("patient_id\n1\n")
    with pytest.raises(ValueError, match="neither the label"):
        loading.load_study_data(spark, small_dir, str(tmp_path))


def test_exported_splits_match_training_table(spark, small_dir, tmp_path):
    report = export_training_dataset(spark, small_dir, str(tmp_path))
    assert_same_rows(
        report,
        run_named_query(small_dir, "temporal_split_report").select(report.columns),
    )

    test_df = (
        Outputs(spark, str(tmp_path))
        .table("training_dataset")
        .read()
        .filter("split = 'test'")
        .drop("split")
    )
    exported_df = read_csv(
        spark, str(tmp_path / "test.csv"), dict(test_df.dtypes), keep_empty_text=True
    )
    assert_same_rows(exported_df, test_df)
