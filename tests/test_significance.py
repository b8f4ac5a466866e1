"""Check test statistics against reference SQL and p-values against numerically integrated densities."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterward.functions import tails
from afterward.learning.study import FeatureStudy
from afterward.operators import significance
from afterward.plans import study
from afterward.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, run_named_query, to_pandas


def integrate_upper_tail(log_density, lower_bound):
    """Integrate a density from ``lower_bound`` upwards on a geometrically spaced grid."""
    log_offsets = np.linspace(-40, 15, 20_001)
    return np.trapezoid(
        np.exp(log_density(lower_bound + np.exp(log_offsets)) + log_offsets),
        log_offsets,
    )


def t_p_value(t, dof):
    log_normalizer = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * integrate_upper_tail(
        lambda x: log_normalizer - (dof + 1) / 2 * np.log1p(x * x / dof), abs(t)
    )


def chi_square_p_value(statistic, dof):
    return integrate_upper_tail(
        lambda x: (dof / 2 - 1) * np.log(x / 2)
        - x / 2
        - math.lgamma(dof / 2)
        - math.log(2),
        statistic,
    )


@pytest.mark.parametrize(
    ("job", "statistics", "p_column", "p_value"),
    [
        (
            study.numeric_feature_tests,
            "t_statistics",
            "t_p_value",
            lambda row: t_p_value(row["t_statistic"], row["dof"]),
        ),
        (
            study.anova_f_scores,
            "f_statistics",
            "p_value",
            lambda row: t_p_value(row["f_score"] ** 0.5, row["dof"]),
        ),
        (
            study.rank_sum_tests,
            "rank_sum_statistics",
            "u_p_value",
            lambda row: min(1, math.erfc(row["z"] / 2**0.5)),
        ),
        (
            study.chi_square_tests,
            "chi_square_statistics",
            "chi2_p_value",
            lambda row: chi_square_p_value(row["chi2_statistic"], row["dof"]),
        ),
    ],
)
def test_statistics_and_p_values(
    spark, awkward_dir, job, statistics, p_column, p_value
):
    result = job(spark, awkward_dir).toArrow()
    expected = run_named_query(awkward_dir, statistics)
    actual_stats = result.drop_columns(p_column)
    assert_same_rows(actual_stats, expected.select(actual_stats.column_names))

    actual_p_values = {row["feature"]: row[p_column] for row in result.to_pylist()}
    assert actual_p_values == pytest.approx(
        {row["feature"]: p_value(row) for row in expected.to_pylist()}, rel=1e-7, abs=0
    )


def test_selects_most_significant_features(spark, medium_dir):
    numeric_p_values = {
        row["feature"]: t_p_value(row["t_statistic"], row["dof"])
        for row in run_named_query(medium_dir, "t_statistics").to_pylist()
    }
    categorical_p_values = {
        row["feature"]: chi_square_p_value(row["chi2_statistic"], row["dof"])
        for row in run_named_query(medium_dir, "chi_square_statistics").to_pylist()
    }
    selected_by_kind = (
        to_pandas(study.significant_features(spark, medium_dir))
        .sort_values("rank")
        .groupby("kind")
        .feature
    )
    for kind, p_values, top_k in (
        ("numeric", numeric_p_values, 6),
        ("categorical", categorical_p_values, 4),
    ):
        significant = sorted(
            (name for name in p_values if p_values[name] < 0.05), key=p_values.get
        )
        assert selected_by_kind.get_group(kind).tolist() == significant[:top_k]


def test_mutual_information_ignores_continuous_noise_and_detects_rare_indicator(spark):
    visits_df = spark.range(5000).selectExpr(
        "int(id % 50 = 0) AS readmitted_30_days",
        "hash(id) / 7 AS noise",
        "double(id % 100 = 0) AS rare",
        "id % 2 AS odd",
    )
    scores = dict(FeatureStudy(visits_df).mutual_information().collect())
    assert scores["noise"] < 0.003 < scores["odd"] < scores["rare"]


def test_tail_probability_edge_cases(spark):
    one_dof = F.lit(1)
    p_values_df = spark.range(1).select(
        tails.t_test_p_value(F.lit(30.0), F.lit(5000)),
        tails.t_test_p_value(F.lit(1.959963985), F.lit(10**11)),
        tails.t_test_p_value(F.lit(500.0), F.lit(5000)),
        tails.t_test_p_value(F.lit(0.0), one_dof),
        tails.t_test_p_value(F.lit(None), one_dof),
        tails.chi_square_tail(F.lit(1e7), one_dof),
        tails.chi_square_tail(F.lit(0.0), F.lit(0)),
        tails.z_test_p_value(F.lit(-0.1)),
    )
    far_tail_p, large_sample_p, *other_p_values = p_values_df.first()
    assert far_tail_p == pytest.approx(t_p_value(30, 5000), rel=1e-7, abs=0)
    assert large_sample_p == pytest.approx(0.05, rel=1e-4)
    assert other_p_values == [0, 1, None, 0, 1, 1]


def test_t_and_rank_sum_statistics_match_hand_computed_values(spark):
    rows = [
        ("x", value, label)
        for label, values in enumerate([(1, 2, 3), (3, 4, 5)])
        for value in values
    ]
    rows += [("lone", 1, 0), ("lone", 2, 1), ("lone", 4, 1)]
    rows += [("split", 1, 0), ("split", 2, 1), ("flat", 1, 0), ("flat", 1, 1)]
    df = create_small_dataframe(spark, rows, "feature string, value double, label int")
    t_tests = {row.feature: row for row in significance.t_tests(df, "label").collect()}

    assert set(t_tests) == {"x", "lone", "split"}
    assert (t_tests["x"].effect_size, t_tests["x"].t_statistic) == pytest.approx(
        (2, -math.sqrt(6))
    )
    assert (t_tests["lone"].effect_size, t_tests["lone"].t_statistic) == (
        None,
        pytest.approx(-2 / math.sqrt(3)),
    )
    assert (t_tests["split"].t_statistic, t_tests["split"].t_p_value) == (None, None)
    assert (
        dict(
            significance.rank_sum_tests(df, "label")
            .select("feature", "u_statistic")
            .collect()
        )["x"]
        == 0.5
    )


def test_chi_square_applies_yates_correction_and_handles_single_class(spark):
    counts = {("a", 0): 10, ("a", 1): 20, ("b", 0): 30, ("b", 1): 15}
    rows = [("x", *cell) for cell, count in counts.items() for _ in range(count)] + [
        ("y", "a", 0),
        ("y", "b", 0),
    ]
    contingency_df = significance.build_contingency_table(
        create_small_dataframe(spark, rows, "feature string, value string, label int"),
        "label",
    )
    corrected, single_class = sorted(
        significance.chi_square_tests(contingency_df).collect()
    )

    assert (corrected.chi2_statistic, corrected.cramers_v) == pytest.approx(
        (6.7522, 0.3000), abs=1e-4
    )
    assert single_class == ("y", 2, 0, 1, None, 0)
