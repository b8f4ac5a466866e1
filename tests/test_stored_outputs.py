"""Tests for the side outputs that jobs write alongside their results."""

import numpy as np
import pandas as pd
import pytest

from afterward.plans import features, preparation, profiles
from afterward.sources.csv_files import read_csv
from afterward.sources.store import Outputs
from tests.support import assert_same_rows, run_sql, run_named_query, to_pandas


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name: Outputs(spark, str(tmp_path)).table(table_name).read()


def test_saves_medians_and_category_codes(spark, small_dir, tmp_path, stored):
    preparation.impute_and_encode(spark, small_dir, str(tmp_path))
    cohort = run_named_query(small_dir, "analysis_cohort").to_pandas()
    medians = dict(stored("medians").collect())

    assert (
        "num_medications" in medians
        and medians == cohort[list(medians)].median().to_dict()
    )
    race_codes = stored("codes").where("feature = 'race'").orderBy("encoded").collect()
    assert [(row.encoded, row.category) for row in race_codes] == list(
        enumerate(sorted(set(cohort.race.fillna("Unknown"))))
    )


def test_saves_scaling_statistics(spark, small_dir, tmp_path, stored):
    preparation.standard_scale(spark, small_dir, str(tmp_path))
    encounters = run_sql(small_dir, "FROM encounters").to_pandas()
    scaling_stats = stored("scaling").collect()

    assert len(scaling_stats) >= 6
    for name, mean, stddev in scaling_stats:
        assert (mean, stddev) == pytest.approx(
            (encounters[name].mean(), encounters[name].std(ddof=0))
        )


def test_saves_target_encoded_stays(spark, small_dir, tmp_path, stored):
    codes_df = preparation.target_encode(spark, small_dir, str(tmp_path)).where(
        "feature = 'gender' AND category = 'F'"
    )
    female_admission_ids = (
        run_named_query(small_dir, "base_features")
        .to_pandas()
        .query("gender == 'F'")
        .admission_id
    )
    encoded = to_pandas(stored("encoded_stays")).set_index("admission_id")
    np.testing.assert_allclose(
        encoded.gender[female_admission_ids], codes_df.first().encoded
    )


def test_saves_class_balance(spark, small_dir, tmp_path, stored):
    profiles.explore_encounters(spark, small_dir, str(tmp_path))
    assert_same_rows(
        stored("class_balance"), run_named_query(small_dir, "class_balance")
    )


def test_saves_screened_cohort(spark, small_dir, tmp_path, stored):
    dropped_columns = [
        row.feature
        for row in profiles.column_screen(spark, small_dir, str(tmp_path)).collect()
        if row.dropped
    ]
    assert dropped_columns == ["diabetesmed"]
    assert_same_rows(
        stored("screened_cohort"),
        run_named_query(small_dir, "analysis_cohort").drop_columns(dropped_columns),
    )


def test_exports_feature_summary_csv(spark, small_dir, tmp_path):
    features.export_training_dataset(spark, small_dir, str(tmp_path))
    exported = to_pandas(
        read_csv(spark, str(tmp_path / "feature_summary.csv"), {})
    ).set_index("feature_name")
    expected = (
        run_named_query(small_dir, "feature_summary")
        .to_pandas()
        .set_index("feature_name")
    )
    pd.testing.assert_frame_equal(
        exported, expected, check_dtype=False, check_like=True
    )
