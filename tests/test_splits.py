"""Tests that splits and folds are exactly sized, unbiased and independent of partitioning."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterward.operators import splits
from afterward.plans.preparation import stratified_split
from tests.support import assert_same_rows, to_pandas


def make_labelled_df(spark, size):
    return spark.range(size).selectExpr("id", "int(id % 7 = 0) AS label")


@pytest.mark.parametrize("rows_per_task", [splits.MAX_ROWS_PER_TASK, 10])
def test_temporal_split_boundaries_can_fall_within_one_date(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(splits, "MAX_ROWS_PER_TASK", rows_per_task)
    date_expr = "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 9 = 0 THEN DATE '2023-01-01' ELSE DATE '2024-01-01' END"
    stays_df = spark.range(-500, 509).selectExpr("id", f"{date_expr} AS admission_date")
    result = to_pandas(splits.with_temporal_split(stays_df, ["id"])).sort_values(
        ["admission_date", "id"]
    )
    assert (
        result.split.tolist() == ["train"] * 607 + ["validation"] * 201 + ["test"] * 201
    )


@pytest.mark.parametrize(("size", "expected"), [(0, []), (4, ["train"] * 4)])
def test_too_few_rows_leave_validation_and_test_splits_empty(spark, size, expected):
    stays_df = spark.range(size).selectExpr("id", "DATE '2024-01-01' AS admission_date")
    assert [
        row.split for row in splits.with_temporal_split(stays_df, ["id"]).collect()
    ] == expected


def test_rejects_split_fractions_summing_above_one(spark):
    with pytest.raises(ValueError, match="more than 1"):
        splits.with_temporal_split(spark.range(1), ["id"], 0.6, 0.5)


@settings(database=None)
@given(st.integers(1, 10**12), st.integers(1, 10**12))
def test_stratum_quotas_are_within_one_row_of_proportional_allocation(
    negatives, positives
):
    counts = {0: negatives, 1: positives}
    total = negatives + positives
    quotas = splits._allocate_stratum_quotas(counts, Fraction(1, 5))
    assert sum(quotas.values()) == math.ceil(Fraction(total, 5))
    for label, count in counts.items():
        assert abs(quotas[label] - Fraction(count, 5)) < 1
        assert abs(quotas[label] - Fraction(count * sum(quotas.values()), total)) < 1


def test_stratified_split_has_exact_size_and_no_id_bias(spark, medium_dir):
    result = to_pandas(stratified_split(spark, medium_dir)).sort_values("patient_id")
    is_test = result.split == "test"

    assert is_test.sum() == math.ceil(len(result) / 5)
    for _, stratum_is_test in is_test.groupby(result.readmitted):
        assert abs(stratum_is_test.sum() - len(stratum_is_test) / 5) < 1
    for start in range(0, 9000, 1000):
        assert abs(is_test.iloc[start : start + 1000].sum() - 200) < 2 * math.sqrt(1000)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_df(spark, 300)
    baseline_df = splits.stratified_split(df, "id", "label", validation_share=0.1)
    assert to_pandas(baseline_df).split.value_counts().to_dict() == {
        "train": 210,
        "test": 60,
        "validation": 30,
    }
    assert_same_rows(
        splits.stratified_split(df.repartition(5), "id", "label", validation_share=0.1),
        baseline_df,
    )
    assert (
        not splits.stratified_split(df, "id", "label", validation_share=0.1, seed=1)
        .exceptAll(baseline_df)
        .isEmpty()
    )


@pytest.mark.parametrize("size", [25, 1003])
def test_fold_sizes_differ_by_at_most_one_within_a_class(spark, size):
    result = to_pandas(
        splits.with_stratified_folds(make_labelled_df(spark, size), "id", "label", 10)
    )
    assert result.fold.between(0, 9).all()
    for _, folds in result.groupby("label").fold:
        fold_sizes = [(folds == fold).sum() for fold in range(10)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
