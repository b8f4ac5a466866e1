"""Tests that the feature-set evaluation and retraining backtest models match independent local reference fits."""

from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest

from afterward.learning.backtests import retrain_quarterly
from afterward.learning.settings import load_settings
from afterward.operators.feature_table import METADATA_COLUMNS
from afterward.plans import stay_models
from afterward.sources.store import Outputs
from afterward.sources.tables import create_small_dataframe
from tests.support import (
    frame,
    objective,
    fit_reference_logistic,
    pairwise_auc,
    predict_probabilities,
    run_sql,
    run_named_query,
    to_pandas,
)


def encoded(features: pd.DataFrame, train_mask: pd.Series) -> pd.DataFrame:
    """Standardise numeric features and one-hot encode categorical ones, fitting both on the training rows."""
    numeric = (
        features.select_dtypes("number").astype(float).replace([np.inf, -np.inf], 0)
    )
    stddevs = numeric[train_mask].std(ddof=0).replace(0, np.inf)
    indicators = pd.get_dummies(features.drop(columns=numeric.columns)).astype(float)
    return ((numeric - numeric[train_mask].mean()) / stddevs).join(
        indicators.loc[:, indicators[train_mask].any()]
    )


def test_each_step_adds_one_feature_set_and_matches_reference_fit(spark, awkward_dir):
    stays = run_named_query(awkward_dir, "build_training_dataset").to_pandas()
    train_mask = stays.split == "train"
    labels = stays.readmission_30_day
    feature_cols = []
    steps = sorted(stay_models.evaluate_feature_sets(spark, awkward_dir).collect())

    assert [step.feature_count for step in steps] == [11, 17, 27, 41, 48, 59]
    for step in steps:
        feature_cols += [
            name
            for name in run_named_query(awkward_dir, step.feature_set).column_names
            if name not in METADATA_COLUMNS
        ]
        inputs = encoded(stays[feature_cols], train_mask)
        weights = fit_reference_logistic(inputs[train_mask], labels[train_mask])
        assert step.objective == pytest.approx(
            objective(inputs[train_mask], labels[train_mask], weights), rel=1e-9
        )
        for split in ("validation", "test"):
            split_mask = stays.split == split
            expected = pairwise_auc(
                labels[split_mask], predict_probabilities(inputs[split_mask], weights)
            )
            assert step[f"{split}_auc"] == pytest.approx(expected, abs=0.002)


def test_quarterly_predictions_match_point_in_time_reference_fit(
    spark, medium_dir, tmp_path
):
    readmissions_sql = "SELECT original_admission_id, coalesce(epoch(created_date), 0) AS entered FROM readmissions"
    first_recorded_at = (
        run_sql(medium_dir, readmissions_sql)
        .to_pandas()
        .groupby("original_admission_id")
        .entered.min()
    )
    stays = run_named_query(medium_dir, "admission_true_counts").to_pandas(
        date_as_object=False
    )
    stays = stays.dropna(subset="discharge_date").set_index("admission_id")
    settings = load_settings()
    features = (
        stays[settings.numerical]
        .fillna(0)
        .join(stays[settings.categorical].fillna("Unknown"))
    )
    actual = to_pandas(
        stay_models.backtest_retraining(spark, medium_dir, str(tmp_path))
    ).set_index("admission_id")
    metrics_df = Outputs(spark, str(tmp_path)).table("quarterly_metrics").read()
    aucs = dict(metrics_df.select("quarter_start", "auc").collect())

    assert sorted(actual.index) == sorted(stays.index) and len(aucs) >= 10
    for start, quarter_stays in stays.groupby(
        stays.discharge_date.dt.to_period("Q").dt.start_time
    ):
        train_mask = (start - stays.discharge_date).dt.days > 30
        labels = (first_recorded_at.reindex(stays.index) < start.timestamp())[
            train_mask
        ].astype(int)
        predictions = actual.loc[quarter_stays.index]
        counts = predictions[
            ["quarter_start", "train_rows", "train_positives"]
        ].drop_duplicates()
        assert counts.values.tolist() == [[start.date(), len(labels), labels.sum()]]
        assert (
            predictions.readmission_30_day == quarter_stays.readmission_30_day
        ).all()
        if labels.nunique() < 2:
            assert predictions.probability.isna().all() and start.date() not in aucs
            continue
        inputs = encoded(features, train_mask)
        expected = predict_probabilities(
            inputs.loc[quarter_stays.index],
            fit_reference_logistic(inputs[train_mask], labels),
        )
        np.testing.assert_allclose(predictions.probability, expected, atol=1e-6)
        if quarter_stays.readmission_30_day.nunique() == 2:
            assert aucs[start.date()] == pytest.approx(
                pairwise_auc(predictions.readmission_30_day, predictions.probability)
            )


def test_training_cutoffs_for_discharges_and_readmission_records(spark):
    discharge_dates = [
        date(2024, 3, 1),
        date(2024, 3, 1),
        date(2024, 3, 1),
        date(2024, 3, 2),
        date(2024, 4, 1),
        None,
    ]
    schema = "admission_id bigint, discharge_date date, age int, readmission_30_day int"
    stays = create_small_dataframe(
        spark,
        [(key, day, 50, int(key < 4)) for key, day in enumerate(discharge_dates)],
        schema,
    )
    created_dates = [
        None,
        datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2024, 4, 1, tzinfo=UTC),
        None,
    ]
    readmissions = [
        {"original_admission_id": key, "created_date": timestamp}
        for key, timestamp in enumerate(created_dates)
    ]
    scored_df = retrain_quarterly(
        stays, frame(spark, "readmissions", readmissions), ["age"], []
    )

    assert sorted(
        scored_df.select(
            "admission_id", "train_rows", "train_positives", "probability"
        ).collect()
    ) == [
        *((key, 0, 0, None) for key in range(4)),
        (4, 3, 2, pytest.approx(2 / 3)),
    ]
