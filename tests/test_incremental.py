"""Incremental jobs produce the correct table regardless of arrival order, batch boundaries and restarts."""

import re
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from afterward.operators.joins import prefilter_by_key_ranges
from afterward.operators.requests import NUMBER_FIELDS, parse_requests
from afterward.operators.returns import explode_by_period, select_stays_for_recompute
from afterward.plans import incremental, scoring
from afterward.sources import store
from afterward.sources.schemas import HOSPITAL_SCHEMAS
from afterward.sources.tables import read_table, stream_table
from afterward.streaming.readmissions import upsert_readmissions
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_input_file,
    get_final_plan,
    fit_reference_logistic,
    predict_probabilities,
    run_sql,
    run_named_query,
    to_pandas,
)

# Maps each streaming job to its source table.
INPUT_TABLE_BY_STREAM = {
    incremental.stream_clean_labs: "lab_results",
    incremental.stream_lab_features: "lab_results",
    incremental.stream_readmissions: "admissions",
    incremental.stream_daily_risk: "form_requests",
    scoring.score_request_stream: "api_requests",
}


def simulate_crash_before_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a crash after a batch's output is written but before it is committed to the checkpoint."""
    (commits_dir,) = output_dir.glob("*/_checkpoint/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_running_query_upserts_readmission_when_earlier_admission_arrives_late(
    spark, tmp_path
):
    def append_admission(key: int, day: int) -> None:
        dates = {
            "admission_date": date(2024, 1, day),
            "discharge_date": date(2024, 1, day + 1),
        }
        append_input_file(
            tmp_path,
            "admissions",
            make_arrow_table(
                "admissions", [{"admission_id": key, "patient_id": 1, **dates}]
            ),
        )

    def collect_readmissions() -> dict[int, int]:
        # The first call may return after a trigger that listed the input files before the latest one arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return dict(
            table.read()
            .select("original_admission_id", "readmission_admission_id")
            .collect()
        )

    table = store.VersionedTable(
        spark, str(tmp_path / "returns"), key="original_admission_id"
    )
    append_admission(1, day=1)
    append_admission(2, day=20)
    query = upsert_readmissions(
        stream_table(spark, str(tmp_path), "admissions"),
        table,
        every="100 milliseconds",
    )
    try:
        assert collect_readmissions() == {1: 2}
        append_admission(3, day=10)
        assert collect_readmissions() == {1: 3, 3: 2}
    finally:
        query.stop()


def test_unmatched_labs_are_buffered_until_their_admission_arrives(
    spark, small_dir, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    def append_and_run(stay_filter: str, lab_filter: str | None = None):
        append_input_file(
            data_dir,
            "admissions",
            run_sql(small_dir, f"FROM admissions WHERE {stay_filter}"),
        )
        if lab_filter:
            append_input_file(
                data_dir,
                "lab_results",
                run_sql(small_dir, f"FROM lab_results WHERE {lab_filter}"),
            )
        return incremental.stream_clean_labs(spark, str(data_dir), str(output_dir))

    assert append_and_run("false", "lab_id % 2 = 0").isEmpty()
    assert_same_rows(
        append_and_run("admission_id % 2 = 0", "true"),
        run_named_query(data_dir, "stream_clean_labs"),
    )
    # Simulate a crash after buffering the batch's rows. The replay then sees stays that the first attempt did not.
    simulate_crash_before_commit(output_dir, 1)
    Path(
        store.get_latest_version(spark, str(output_dir / "lab_results")).folder,
        store.COMMIT_MARKER,
    ).unlink()
    assert_same_rows(
        append_and_run("admission_id % 2 = 1"),
        run_named_query(small_dir, "stream_clean_labs"),
    )


def test_stay_batch_scans_history_once_with_period_filter_pushdown(
    spark, medium_dir, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    stays = read_table(spark, medium_dir, "admissions")
    history = store.VersionedTable(
        spark, str(tmp_path / "history"), order=("period", "patient_id")
    )
    history.add(explode_by_period(stays), mark=0)
    new_stays = stays.where(
        "admission_date BETWEEN '2024-06-01' AND '2024-06-02' AND length_of_stay BETWEEN 1 AND 5"
    )

    final_plan, _ = get_final_plan(
        select_stays_for_recompute(new_stays, history.read())
    ).split("== Initial Plan ==")
    (scan,) = [
        line
        for line in final_plan.splitlines()
        if "FileScan" in line and "/history/" in line
    ]
    min_period, max_period = map(int, re.findall(r"ThanOrEqual\(period,(\d+)\)", scan))
    assert max_period - min_period == 2


def test_range_prefilter_retains_sparse_keys_and_prunes_rows(spark):
    df = spark.range(-5000, 5000)
    keys_df = spark.range(-70, 70).selectExpr("if(id = 0, NULL, id * abs(id)) AS id")
    filtered_df = prefilter_by_key_ranges(df, keys_df, "id", block=4)
    assert (
        keys_df.dropna().subtract(filtered_df).isEmpty() and filtered_df.count() < 6000
    )
    assert prefilter_by_key_ranges(df, keys_df.limit(0), "id").isEmpty()


def test_requests_are_scored_by_same_trained_model_after_restart(
    spark, medium_dir, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    append_input_file(
        data_dir,
        "api_requests",
        run_sql(medium_dir, "FROM api_requests WHERE request_id % 2 = 0"),
    )
    with pytest.raises(FileNotFoundError):
        scoring.serve_requests(spark, str(data_dir), str(output_dir))
    scoring.train_and_serve_requests(
        spark, medium_dir, str(output_dir), request_dir=str(data_dir)
    )
    initial_weights = (
        store.load_model(spark, str(output_dir / "model")).stages[-1].weights
    )
    assert (
        scoring.train_request_model(spark, medium_dir, str(output_dir), seed=1)
        .first()
        .auc
        > 0.6
    )
    simulate_crash_before_commit(output_dir, 0)
    append_input_file(
        data_dir, "api_requests", run_sql(medium_dir, "FROM api_requests")
    )
    responses = scoring.serve_requests(
        spark, str(data_dir), str(output_dir), str(output_dir)
    )

    assert_same_rows(
        responses.select("request_id", "status"),
        run_named_query(medium_dir, "score_request_stream").select([0, 1]),
    )
    requests = parse_requests(read_table(spark, medium_dir, "api_requests")).join(
        responses, "request_id"
    )
    scored = to_pandas(requests.where("status = 'scored'"))
    features = (
        scored[list(NUMBER_FIELDS)]
        .assign(gender=scored.gender.str.lower() == "female")
        .astype(float)
    )
    np.testing.assert_allclose(
        scored.probability,
        1 / (1 + np.exp(-(features @ initial_weights[:-1] + initial_weights[-1]))),
    )
    assert (scored.readmitted == (scored.probability > 0.5)).all()
    assert responses.where(
        "status = 'rejected' AND (probability IS NOT NULL OR readmitted IS NOT NULL)"
    ).isEmpty()

    labeled = run_sql(
        medium_dir, "FROM encounters WHERE readmitted IN (0, 1)"
    ).to_pandas()[[*features, "readmitted"]]
    labeled = labeled.assign(
        gender=labeled.gender.str.strip().str.lower().map({"male": 0, "female": 1})
    ).dropna()
    reference_weights = fit_reference_logistic(
        labeled[list(features)], labeled.readmitted
    )
    assert (
        scored.probability - predict_probabilities(features, reference_weights)
    ).abs().mean() < 0.015


def test_rejected_requests_are_quarantined_with_body_and_reason(
    spark, small_dir, tmp_path
):
    rejected_count = (
        scoring.score_request_stream(spark, small_dir, str(tmp_path))
        .where("status = 'rejected'")
        .count()
    )
    quarantine = pq.read_table(tmp_path / "answers" / "status=rejected").to_pylist()
    bodies = {
        row["request_id"]: row["request_body"]
        for row in run_sql(small_dir, "FROM api_requests").to_pylist()
    }

    assert len(quarantine) == rejected_count > 0
    assert all(
        row["reason"] and row["request_body"] == bodies[row["request_id"]]
        for row in quarantine
    )


def test_incremental_counts_match_full_rebuild_and_refresh_is_idempotent(
    spark, awkward_dir, tmp_path
):
    data_dir = tmp_path / "data"
    before_cutoff = "epoch_us(created_date) < epoch_us(TIMESTAMP '2025-07-01')"

    def refresh():
        return incremental.refresh_stay_counts(
            spark, str(data_dir), str(tmp_path / "output"), "2024-01-01"
        )

    for condition in (f"({before_cutoff}) IS NOT FALSE", f"({before_cutoff}) IS FALSE"):
        for name in HOSPITAL_SCHEMAS:
            append_input_file(
                data_dir, name, run_sql(awkward_dir, f"FROM {name} WHERE {condition}")
            )
        merged = refresh()

    assert_same_rows(merged, run_named_query(awkward_dir, "refresh_stay_counts"))
    assert_same_rows(refresh(), merged)


def test_late_arriving_rows_and_rows_with_null_created_date_are_counted_once(
    spark, awkward_dir, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    late_filters = {
        "diagnoses": "true",
        "admissions": "admission_id % 3 = 0",
        "lab_results": "created_date IS NULL",
    }

    def refresh():
        return incremental.refresh_stay_counts(
            spark, str(data_dir), str(output_dir)
        ).drop("last_action")

    for name in HOSPITAL_SCHEMAS:
        append_input_file(
            data_dir,
            name,
            run_sql(
                awkward_dir,
                f"FROM {name} WHERE NOT ({late_filters.get(name, 'false')})",
            ),
        )
    refresh()
    for name, condition in late_filters.items():
        late_rows = run_sql(awkward_dir, f"FROM {name} WHERE {condition}")
        assert len(late_rows) > 0
        append_input_file(data_dir, name, late_rows)

    expected = run_named_query(awkward_dir, "refresh_stay_counts").drop_columns(
        "last_action"
    )
    assert_same_rows(refresh(), expected)
    simulate_crash_before_commit(output_dir, 1)
    assert_same_rows(refresh(), expected)
