"""Resampling balances the classes, and synthetic samples are interpolated between exact nearest neighbours."""

import numpy as np
import pytest

from afterward.operators import resampling
from afterward.plans import preparation
from afterward.sources.schemas import MEASURES
from afterward.sources.store import Outputs
from tests.support import assert_same_rows, run_sql, to_pandas


@pytest.fixture(scope="module")
def training(awkward_dir):
    """Return the valid rows indexed by patient ID, and their pairwise distance matrix."""
    pdf = run_sql(awkward_dir, "FROM encounters WHERE readmitted IN (0, 1)").to_pandas()
    pdf = pdf.dropna(subset=MEASURES).set_index("patient_id")
    scaled = (pdf[list(MEASURES)] / pdf[list(MEASURES)].std(ddof=0)).to_numpy()
    distances = np.linalg.norm(scaled[:, None] - scaled[None], axis=-1)
    np.fill_diagonal(distances, np.inf)
    return pdf, distances


def assert_interpolated(samples, train_pdf, distances):
    is_minority = (train_pdf.readmitted == 1).to_numpy()
    base_idx = train_pdf.index.get_indexer(samples.base_id)
    neighbor_idx = train_pdf.index.get_indexer(samples.neighbor_id)
    values = train_pdf[list(MEASURES)].to_numpy()

    assert sorted(samples.sample_id) == list(
        range(1, len(train_pdf) - 2 * is_minority.sum() + 1)
    )
    assert (
        is_minority[base_idx].all()
        and is_minority[neighbor_idx].all()
        and (samples.readmitted == 1).all()
    )
    ranks = (
        distances[base_idx][:, is_minority]
        < distances[base_idx, neighbor_idx][:, None] * (1 - 1e-6)
    ).sum(axis=1)
    assert set(ranks) == {0, 1, 2, 3, 4}
    assert samples.gap.between(0, 1).all() and samples.gap.mean() == pytest.approx(
        0.5, abs=0.05
    )
    expected = values[base_idx] + samples.gap.to_numpy()[:, None] * (
        values[neighbor_idx] - values[base_idx]
    )
    np.testing.assert_allclose(samples[list(MEASURES)], expected)


def test_smote_uses_base_rows_evenly(spark, awkward_dir, training, tmp_path):
    train_pdf, distances = training
    samples = to_pandas(preparation.smote_resample(spark, awkward_dir, str(tmp_path)))
    assert_interpolated(samples, train_pdf, distances)

    samples_per_base = samples.base_id.value_counts()
    assert (
        len(samples_per_base) == train_pdf.readmitted.sum()
        and samples_per_base.max() - samples_per_base.min() <= 1
    )
    balanced = to_pandas(Outputs(spark, str(tmp_path)).table("balanced_rows").read())
    assert (len(balanced), balanced.readmitted.mean()) == (
        len(train_pdf) + len(samples),
        0.5,
    )


def test_adasyn_weights_base_rows_by_majority_neighbor_count(
    spark, awkward_dir, training
):
    train_pdf, distances = training
    samples = to_pandas(preparation.adasyn_resample(spark, awkward_dir))
    assert_interpolated(samples, train_pdf, distances)

    base_stats = samples.groupby("base_id").majority_neighbors.agg(["first", "size"])
    base_distances = distances[train_pdf.index.get_indexer(base_stats.index)]
    kth_distance = np.sort(base_distances)[:, 4:5]
    is_majority = (train_pdf.readmitted == 0).to_numpy()
    assert (
        base_stats["first"]
        >= (is_majority & (base_distances < kth_distance * (1 - 1e-6))).sum(axis=1)
    ).all()
    assert (
        base_stats["first"]
        <= (is_majority & (base_distances <= kth_distance * (1 + 1e-6))).sum(axis=1)
    ).all()
    assert (
        abs(
            base_stats["size"]
            - len(samples) * base_stats["first"] / base_stats["first"].sum()
        )
        < 1
    ).all()


def test_smote_on_tiny_minority_stays_within_folds_and_is_independent_of_task_count(
    spark, monkeypatch
):
    columns = [
        "id AS key",
        "int(id >= 6) AS label",
        "int(id) AS size",
        "1 AS flat",
        "id % 2 AS fold",
    ]
    df = spark.range(500).selectExpr(*columns)
    single_batch_samples = resampling.smote(
        df, "key", "label", ["size", "flat"], within="fold"
    )
    monkeypatch.setattr(resampling, "SAMPLES_PER_TASK", 25)
    samples = resampling.smote(
        df.repartition(3), "key", "label", ["size", "flat"], within="fold"
    ).toArrow()

    assert_same_rows(samples, single_batch_samples)
    samples = samples.to_pandas()
    assert sorted(samples.sample_id) == list(range(1, 489))
    assert (samples.label == 0).all() and (
        samples.neighbor_id % 2 == samples.fold
    ).all()


def test_random_resampling_balances_classes(spark, medium_dir):
    copies = (
        to_pandas(preparation.random_resample(spark, medium_dir))
        .groupby(["method", "readmitted"])
        .copies
    )
    minority_count = copies.size()["oversample", 1]
    majority_count = copies.size()["oversample", 0]

    assert copies.sum().tolist() == [
        majority_count,
        majority_count,
        minority_count,
        minority_count,
    ]
    assert (copies.min().tolist(), copies.max()[["undersample"]].tolist()) == (
        [1, 1, 0, 1],
        [1, 1],
    )
    # Sampling with replacement gives approximately Poisson counts, whose variance equals their mean.
    assert copies.var()["oversample", 1] == pytest.approx(
        majority_count / minority_count - 1, rel=0.15
    )


def test_resampling_single_class_is_noop(spark):
    df = spark.range(5).selectExpr("id AS key", "0 AS label", "int(id) AS size")
    assert_same_rows(resampling.oversample(df, "key", "label"), df)
    assert_same_rows(resampling.undersample(df, "key", "label"), df)
    assert resampling.smote(df, "key", "label", ["size"]).isEmpty()
