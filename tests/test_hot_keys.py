"""Tests that skewed keys are split or pre-aggregated before they can overload a single task."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from afterward.operators import cleaning, joins, labels, reports, returns
from afterward.operators.cleaning_stages import clean_and_audit
from afterward.operators.feature_table import build_training_table
from afterward.operators.history import with_prior_stay_stats
from afterward.operators.joins import lookup
from afterward.operators.splits import TRAIN
from afterward.plans.cleaning import stay_length_filter
from afterward.plans.features import build_training_dataset, medication_features
from afterward.plans.reports import admission_features
from afterward.sources.csv_files import read_csv
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.store import Outputs
from afterward.sources.tables import read_tables
from tests.support import assert_same_rows, get_final_plan, to_pandas

NUM_ROWS = 30_000


@pytest.fixture
def tables(spark, configure):
    """Build tables skewed on one patient and one admission, and lower the AQE skew thresholds to kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    ids = spark.range(NUM_ROWS, numPartitions=8)
    skewed_key = "if(id % 2 = 0, 0, id)"
    admission_date = f"date_add(DATE '2024-01-01', int({skewed_key} % 300))"
    return {
        "admissions": ids.selectExpr(
            "id AS admission_id",
            f"{skewed_key} AS patient_id",
            f"{admission_date} AS admission_date",
            f"{admission_date} + 2 AS discharge_date",
            "hash(id) AS length_of_stay",
        ),
        "diagnoses": ids.selectExpr(
            "id AS diagnosis_id",
            f"{skewed_key} AS admission_id",
            "'I10' AS icd_code",
            "md5(string(id)) AS diagnosis_description",
        ),
        "readmissions": ids.selectExpr(
            "id AS readmission_id",
            f"{skewed_key} AS original_admission_id",
            "hash(id) AS days_between",
        ),
    }


def test_lookup_uses_skew_join_between_aggregations_on_join_key(tables):
    stays = tables["admissions"]
    joined_df = lookup(stays, stays.groupBy("patient_id").count(), "patient_id")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("patient_id").agg(F.sum("count"), F.max("length_of_stay"))
    )


def test_history_uses_skew_join_for_patient_with_many_same_day_stays(tables):
    assert "skew=true" in get_final_plan(
        with_prior_stay_stats(tables["admissions"], tables["admissions"])
    )


def test_risk_report_uses_skew_join_for_stay_with_many_diagnoses(tables):
    assert "skew=true" in get_final_plan(
        reports.high_risk_diagnoses(tables, min_cases=1)
    )


def test_labels_use_skew_join_for_stay_with_many_readmissions(tables):
    assert "skew=true" in get_final_plan(
        labels.join_readmission_labels(tables["admissions"], tables["readmissions"])
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(tables):
    deduplicated_df = cleaning.deduplicate_keep_first(
        tables["diagnoses"], ["admission_id", "icd_code"], "diagnosis_id"
    )
    assert "partial_min_by" in get_final_plan(deduplicated_df)


def test_same_day_stays_are_pruned_before_shuffle(tables):
    reversed_stays = tables["admissions"].withColumn(
        "discharge_date", F.date_sub("admission_date", 1)
    )
    readmissions_df = returns.find_first_readmissions(reversed_stays, reversed_stays)

    assert "row_number(), 2, Partial" in get_final_plan(readmissions_df)
    assert to_pandas(
        readmissions_df
    ).readmission_admission_id.value_counts().to_dict() == {0: NUM_ROWS // 2 - 1, 2: 1}


def test_long_readmission_chain_is_fully_resolved(spark):
    length = 20_001
    stays = spark.range(length).selectExpr(
        "id AS admission_id",
        "7L AS patient_id",
        "date_add(DATE '1900-01-01', int(id) * 3) AS admission_date",
        "date_add(DATE '1900-01-02', int(id) * 3) AS discharge_date",
    )
    chains = to_pandas(returns.build_readmission_chains(stays))

    assert (chains.last_admission_id == length - 1).all()
    assert (chains.returns_ahead == length - 1 - chains.admission_id).all()
    assert date(1900, 1, 1) + timedelta(int(chains.chain_days.max())) == date(
        1900, 1, 2
    ) + timedelta(3 * (length - 1))


def test_filters_and_projections_are_pushed_down(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "LessThanOrEqual(length_of_stay,30)" in get_final_plan(
        stay_length_filter(spark, small_dir)
    )
    assert "struct<admission_id:bigint,medication_name:string>" in get_final_plan(
        medication_features(spark, small_dir)
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [build_training_dataset, admission_features])
def test_label_join_shuffles_wide_rows_only_when_readmissions_are_skewed(
    spark, small_dir, configure, monkeypatch, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    baseline_df = job(spark, small_dir)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 0)
    skewed_df = job(spark, small_dir)

    assert "hashpartitioning(coalesce(_lookup_admission_id" not in get_physical_plan(
        baseline_df
    )
    assert get_physical_plan(baseline_df).count("Exchange") < get_physical_plan(
        skewed_df
    ).count("Exchange")
    assert_same_rows(skewed_df, baseline_df)


def test_split_filter_is_pushed_down_to_child_table_scans(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    tables = read_tables(spark, awkward_dir)
    train_df = build_training_table(tables, only=TRAIN)

    for name in ("diagnoses", "lab_results", "medications"):
        assert re.search(
            rf"{name}\.parquet.*PushedFilters: .*LessThanOrEqual\(admission_id",
            get_physical_plan(train_df),
        )
    assert_same_rows(train_df, build_training_table(tables).where(TRAIN))
    assert build_training_table(
        tables, test_share=1, validation_share=0, only=TRAIN
    ).isEmpty()


def test_cleaning_audit_does_not_rescan_columns(spark, small_dir):
    metrics_df = clean_and_audit(read_tables(spark, small_dir), Outputs(spark).store)
    assert set(re.findall(r"ReadSchema: (\S+)", get_physical_plan(metrics_df))) == {
        "struct<>"
    }


def test_orphans_are_dropped_without_rejoining_parent_tables(spark, small_dir):
    tables = read_tables(spark, small_dir)
    for df in cleaning.drop_orphan_records(
        tables, materialize_as_parquet(cleaning.build_orphan_report(tables))
    ).values():
        assert get_physical_plan(df).count(
            "FileScan"
        ) == 2 and "SortMergeJoin" not in get_physical_plan(df)


def test_csv_is_splittable_unless_multi_line_is_enabled(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    (tmp_path / "ids.csv").write_text(
        "id\n" + "".join(f"{key}\n" for key in range(3000))
    )
    split_df, unsplit_df = (
        read_csv(spark, str(tmp_path / "ids.csv"), {"id": "int"}, multi_line=enabled)
        for enabled in (False, True)
    )

    assert (
        split_df.rdd.getNumPartitions() > 4 and unsplit_df.rdd.getNumPartitions() == 1
    )
    assert_same_rows(split_df, unsplit_df)
