"""Tests that sketch-based approximate statistics stay within their stated error bounds."""

import numpy as np
import pytest

from afterward.operators import profiling
from afterward.operators.quantiles import QUARTILES
from afterward.plans import evaluation, profiles
from tests.support import run_sql, run_named_query, to_pandas


def assert_quartiles(stats, values):
    tolerance = len(values) / profiling.QUARTILE_ACCURACY + 1
    for name, quantile in QUARTILES.items():
        assert (
            (values < stats[name]).sum() - tolerance
            <= quantile * len(values)
            <= (values <= stats[name]).sum() + tolerance
        )


def test_lab_profile(spark, awkward_dir):
    labs = run_sql(
        awkward_dir,
        "SELECT * REPLACE (coalesce(test_name, '-') AS test_name) FROM lab_results",
    )
    labs_by_test = labs.to_pandas().groupby("test_name")
    profile = profiles.lab_profile_approx(spark, awkward_dir).fillna("-").collect()

    assert len(profile) == len(labs_by_test)
    for stats in profile:
        group = labs_by_test.get_group(stats.test_name)
        values = group.test_value[np.isfinite(group.test_value)]
        assert (stats.test_count, stats.value_count) == (len(group), len(values))
        assert stats.distinct_stays == pytest.approx(
            group.admission_id.nunique(), rel=0.05
        )
        assert_quartiles(stats, values)


def test_feature_summary(spark, small_dir):
    features = (
        run_named_query(small_dir, "build_training_dataset")
        .to_pandas()
        .select_dtypes("number")
    )
    profile = profiles.feature_summary_approx(spark, small_dir).collect()

    assert {stats.feature_name for stats in profile} == set(features) - {
        "admission_id",
        "patient_id",
    }
    for stats in profile:
        values = features[stats.feature_name]
        exact = (len(values), values.mean(), values.min(), values.max())
        assert (stats.row_count, stats.mean, stats.min, stats.max) == pytest.approx(
            exact
        )
        assert stats.unique_values == pytest.approx(values.round(9).nunique(), rel=0.05)
        assert_quartiles(stats, values)


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr("sqrt(id div 2) AS root")
    (stats,) = profiling.approximate_profile(df, ["root"]).collect()
    assert stats.unique_values == pytest.approx(150_000, rel=0.05)
    assert_quartiles(stats, to_pandas(df).root)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_roc_curve(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_curves = (
        run_named_query(data_dir, "roc_curve")
        .to_pandas()
        .sort_values("point")
        .groupby("model_name")
    )
    approx_curves = (
        to_pandas(evaluation.roc_curve_approx(spark, data_dir))
        .sort_values("fpr_percent")
        .groupby("model_name")
    )

    for name, exact in exact_curves:
        points = approx_curves.get_group(name)
        assert points.fpr_percent.tolist() == list(range(101))
        assert points.tpr.is_monotonic_increasing
        np.testing.assert_allclose(
            points.auc, np.trapezoid(exact.tpr, exact.fpr), atol=0.001
        )
        # fpr + tpr is strictly increasing along a curve, so it identifies the matching point on the exact curve.
        expected_tpr = np.interp(
            points.fpr_percent / 100 + points.tpr, exact.fpr + exact.tpr, exact.tpr
        )
        np.testing.assert_allclose(points.tpr, expected_tpr, atol=0.001)
