"""Hand-computed test cases that catch mistakes shared by a job and its reference SQL."""

from datetime import UTC, date, datetime

import pytest

from afterward.operators import encoding, profiling, reports
from afterward.plans import evaluation, features
from afterward.sources.schemas import SCHEMAS
from afterward.sources.tables import create_small_dataframe
from tests.support import make_arrow_table, append_input_file


def write_input_tables(data_dir, **tables) -> str:
    for name in SCHEMAS:
        append_input_file(data_dir, name, make_arrow_table(name, tables.get(name, [])))
    return str(data_dir)


def make_admission(
    admission_id: int, admission_date: date, discharge_date: date
) -> dict:
    stay_fields = {
        "admission_date": admission_date,
        "discharge_date": discharge_date,
        "length_of_stay": (discharge_date - admission_date).days,
    }
    return {
        "admission_id": admission_id,
        "patient_id": 1,
        "admission_type": "Urgent",
        **stay_fields,
    }


def test_derived_features(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        patients=[{"patient_id": 1, "age": 66, "insurance_type": "Private"}],
        admissions=[
            make_admission(1, date(2024, 1, 1), date(2024, 1, 2)),
            make_admission(2, date(2024, 4, 1), date(2024, 4, 5)),
        ],
        diagnoses=[
            {"admission_id": 2, "icd_code": code} for code in ("I50.9", "e11", "I25.1")
        ],
        lab_results=[{"admission_id": 2, "abnormal_flag": flag} for flag in "HLN"],
    )
    (row,) = (
        features.derived_features(spark, data_dir).filter("admission_id = 2").collect()
    )
    # Two of the three diagnoses count as comorbidities: 2 * 2 + 0.5 * 3 + 0.3 * 2.
    assert row == (
        2,
        0,
        4,
        2,
        92,
        2,
        pytest.approx(6.1),
        264,
        8,
        66,
        "Senior_Private",
        "Unknown",
    )


def test_point_in_time_history_excludes_future_readmissions(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        admissions=[
            make_admission(1, date(2024, 1, 1), date(2024, 1, 4)),
            make_admission(2, date(2024, 1, 10), date(2024, 1, 11)),
        ],
        readmissions=[
            {"original_admission_id": 1, "readmission_date": date(2024, 1, day)}
            for day in (10, 11)
        ],
    )
    jobs = (features.admission_history, features.point_in_time_history)
    rows = [job(spark, data_dir).filter("admission_id = 2").first() for job in jobs]
    assert [row.previous_readmissions for row in rows] == [2, 1] and rows[
        0
    ].days_since_last_discharge == 6


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    df = create_small_dataframe(
        spark,
        [(value, 0) for value in (1, 2, 3, 4, 5, 6, 7, 13, 14)],
        "days int, label int",
    )
    (stats,) = profiling.compute_box_plot_stats(df, ["days"], "label").collect()
    # The quartiles are 3 and 7, so the upper fence is 7 + 1.5 * 4 = 13.
    assert (
        stats.q25,
        stats.q50,
        stats.q75,
        stats.whisker_low,
        stats.whisker_high,
        stats.outlier_count,
    ) == (3, 5, 7, 1, 13, 1)


def test_target_encoding_shrinks_towards_training_mean(spark):
    rows = [
        ("a", "train", 1),
        *[("b", "train", 0)] * 3,
        ("a", "test", 1),
        ("c", "test", 1),
    ]
    codes_df = encoding.target_codes(
        create_small_dataframe(spark, rows, "ward string, split string, label int"),
        ["ward"],
        "label",
    )
    assert dict(codes_df.select("category", "encoded").collect()) == pytest.approx(
        {"a": 6 / 21, "b": 5 / 23, "c": 0.25}
    )


def test_multiplied_count_overflow_returns_null_and_keeps_row(spark):
    def make_detail_df(row_count: int, *columns: str):
        return spark.range(row_count).selectExpr("1L AS admission_id", *columns)

    tables = {
        name: spark.createDataFrame(make_arrow_table(name, [])) for name in SCHEMAS
    } | {
        "patients": spark.createDataFrame(
            make_arrow_table("patients", [{"patient_id": 1}])
        ),
        "admissions": spark.createDataFrame(
            make_arrow_table(
                "admissions", [make_admission(1, date(2024, 1, 1), date(2024, 1, 2))]
            )
        ),
        "diagnoses": make_detail_df(2**16, "id > 0 AS primary_diagnosis"),
        "lab_results": make_detail_df(2**16, "'N' AS abnormal_flag"),
        "medications": make_detail_df(2**16),
        "stay_procedures": make_detail_df(2**15),
    }
    (row,) = reports.multiplied_counts(tables).collect()
    assert (
        row.diagnosis_count,
        row.primary_diagnosis_count,
        row.abnormal_lab_count,
    ) == (None, 2**63 - 2**47, 0)


def test_drift_report_for_numeric_and_categorical_features(spark, tmp_path):
    baseline_rows = [(10, "a"), (20, "a"), (30, "b"), (40, "c")]
    request_rows = [(35, "a"), (40, "A"), (None, None)]
    leap_day_timestamp = datetime(2024, 2, 29, 23, tzinfo=UTC)
    data_dir = write_input_tables(
        tmp_path,
        encounters=[
            *(
                {"age": age, "race": race, "readmitted": 0}
                for age, race in baseline_rows
            ),
            {"age": 35, "race": "A"},
        ],
        form_requests=[
            {"age": age, "race": race, "received_at": leap_day_timestamp}
            for age, race in request_rows
        ],
    )
    report = {
        row.feature: row
        for row in evaluation.request_drift_report(spark, data_dir).collect()
    }

    assert len(report) == 13
    assert report["age"] == (date(2024, 2, 1), "age", "numeric", 3, 1, 1, 0.75)
    assert report["race"] == (date(2024, 2, 1), "race", "categorical", 3, 1, 1, 0.5)
    assert report["admission_type_id"][2:] == ("categorical", 3, 3, 0, None)
