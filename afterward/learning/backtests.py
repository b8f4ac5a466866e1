"""Backtests that fit a series of logistic models to hospital stays. All models in a backtest share data scans."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import finite_or_null, utc_date
from afterward.learning.logistic import (
    ModelVariant,
    fit_variants,
    compute_objectives,
    score_with_model_table,
)
from afterward.learning.steps import Design, Standardize
from afterward.learning.training_set import TrainingSet
from afterward.operators import encoding, metrics
from afterward.operators.labels import STAY_LABEL
from afterward.operators.missing import UNKNOWN, split_columns_by_type
from afterward.operators.returns import READMISSION_WINDOW_DAYS
from afterward.operators.splits import HELD_OUT, TRAIN
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.tables import create_small_dataframe

# Quarters are indexed from year 0. These sentinels sort before and after every real quarter.
ALWAYS, NEVER = -(2**31), 2**31 - 1


def compare_feature_sets(
    stays_df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add feature sets cumulatively; at each step, fit on the train split and report validation and test AUC."""
    step_by_feature = {
        name: step
        for step, features in enumerate(feature_sets.values(), 1)
        for name in features
    }
    numeric_cols, categorical_cols = split_columns_by_type(
        stays_df, list(step_by_feature)
    )
    imputed_cols = [
        F.zeroifnull(finite_or_null(F.col(name).cast("double"))).alias(name)
        for name in numeric_cols
    ]
    stays_df = materialize_as_parquet(
        stays_df.select(*imputed_cols, *categorical_cols, STAY_LABEL, "split")
    )
    train_df = stays_df.filter(TRAIN)
    levels = encoding.fit_one_hot_levels(train_df, categorical_cols, drop_first=False)
    design = Design(
        [Standardize(moments=encoding.compute_moments(train_df, numeric_cols))],
        numeric_cols,
        levels,
    )
    training = TrainingSet.of(train_df, design, STAY_LABEL)

    steps = range(1, len(feature_sets) + 1)
    splits = ("validation", "test")
    added_at_step = np.array(
        [
            step_by_feature[name]
            for name in (*numeric_cols, *(column for column, _ in levels))
        ]
    )
    variants = [
        ModelVariant(ignored=tuple(np.flatnonzero(added_at_step > step)))
        for step in steps
    ]
    coefficients = fit_variants(training, variants)
    models = [
        (step, split, weights)
        for step, weights in zip(steps, coefficients)
        for split in splits
    ]
    models_df = create_small_dataframe(
        stays_df.sparkSession, models, "step int, split string, weights array<double>"
    )
    scored_df = score_with_model_table(
        design.encode(stays_df.filter(HELD_OUT)), models_df, "split", design.shape
    )
    auc_rows = metrics.auc(
        scored_df, STAY_LABEL, ["step", "split"], "probability"
    ).collect()
    aucs = {(row.step, row.split): row.auc for row in auc_rows}

    counts = accumulate(map(len, feature_sets.values()))
    rows = [
        (step, *values, *(aucs.get((step, split)) for split in splits))
        for step, *values in zip(
            steps,
            feature_sets,
            counts,
            compute_objectives(training, variants, coefficients),
        )
    ]
    schema = "step int, feature_set string, feature_count int, objective double, validation_auc double, test_auc double"
    return create_small_dataframe(stays_df.sparkSession, rows, schema)


def retrain_quarterly(
    stays_df: DataFrame,
    readmissions_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Score each discharged stay with a point-in-time model trained as of the first day of its discharge quarter.

    Each model trains on stays whose readmission window had closed by then, labelled using only the readmission
    records created by then. Adds ``quarter_start``, ``train_rows``, ``train_positives`` and ``probability``.
    The probability is null unless the training data contains both classes.
    """
    known_from = F.coalesce(_quarter_index(utc_date("created_date")) + 1, F.lit(ALWAYS))
    readmissions_by_stay = readmissions_df.groupBy(
        F.col("original_admission_id").alias("admission_id")
    )
    quarter_cols = {
        "quarter": _quarter_index(F.col("discharge_date")),
        "usable_from": _quarter_index(
            F.date_add("discharge_date", READMISSION_WINDOW_DAYS)
        )
        + 1,
        "positive_from": F.coalesce("positive_from", F.lit(NEVER)),
    }
    stays_df = materialize_as_parquet(
        stays_df.filter("discharge_date IS NOT NULL")
        .join(
            readmissions_by_stay.agg(F.min(known_from).alias("positive_from")),
            "admission_id",
            "left",
        )
        .withColumns(quarter_cols)
        .fillna(0, list(numeric_cols))
        .fillna(UNKNOWN, list(categorical_cols))
    )
    quarterly_stats = _compute_training_stats(stays_df, numeric_cols)
    # Unseen categories keep a coefficient of 0, and scaling a feature is equivalent to scaling its
    # penalty, so the same encoding can be reused for every quarter.
    design = Design(
        [],
        numeric_cols,
        encoding.fit_one_hot_levels(stays_df, categorical_cols, drop_first=False),
    )
    variants = [
        stats.variant() for stats in quarterly_stats if 0 < stats.positives < stats.rows
    ]
    weights = {}
    if variants:
        training = TrainingSet.of(
            stays_df, design, STAY_LABEL, keep=["usable_from", "positive_from"]
        )
        weights = {
            variant.as_of: coefs
            for variant, coefs in zip(variants, fit_variants(training, variants))
        }
    models_df = create_small_dataframe(
        stays_df.sparkSession,
        [
            (stats.quarter, stats.rows, stats.positives, weights.get(stats.quarter))
            for stats in quarterly_stats
        ],
        "quarter int, train_rows bigint, train_positives bigint, weights array<double>",
    )
    scored_df = score_with_model_table(
        design.encode(stays_df), models_df, "quarter", design.shape
    )
    return scored_df.withColumn("quarter_start", F.trunc("discharge_date", "quarter"))


@dataclass(frozen=True)
class _TrainingStats:
    """Row count, positive count and numeric feature standard deviations of one quarter's training data."""

    quarter: int
    rows: int
    positives: int
    deviations: np.ndarray

    def variant(self) -> ModelVariant:
        constant_features = np.flatnonzero(self.deviations == 0)
        return ModelVariant(
            ignored=tuple(constant_features),
            scales=tuple(self.deviations),
            as_of=self.quarter,
        )


def _compute_training_stats(
    df: DataFrame, numeric_cols: Sequence[str]
) -> list[_TrainingStats]:
    """Aggregate stays by ``usable_from`` quarter in Spark, then accumulate the small result on the driver."""
    moments = (F.array(*map(agg_fn, numeric_cols)) for agg_fn in (F.avg, F.var_pop))
    increments = {
        period: aggs
        for period, *aggs in df.groupBy("usable_from")
        .agg(F.count("*"), *moments)
        .collect()
    }
    new_positives = dict(
        df.groupBy(F.greatest("usable_from", "positive_from")).count().collect()
    )
    scoring_quarters = {
        quarter for (quarter,) in df.select("quarter").distinct().collect()
    }

    stats = []
    num_rows = 0
    positives = 0
    means = np.zeros(len(numeric_cols))
    sum_sq_dev = np.zeros(len(numeric_cols))
    for quarter in sorted({*increments, *new_positives, *scoring_quarters}):
        positives += new_positives.get(quarter, 0)
        if quarter in increments:
            batch_count, batch_means, batch_variances = increments[quarter]
            delta = batch_means - means
            batch_fraction = batch_count / (num_rows + batch_count)
            sum_sq_dev = (
                sum_sq_dev
                + batch_count * np.array(batch_variances)
                + delta**2 * num_rows * batch_fraction
            )
            num_rows = num_rows + batch_count
            means = means + delta * batch_fraction
        if quarter in scoring_quarters:
            stats.append(
                _TrainingStats(
                    quarter, num_rows, positives, np.sqrt(sum_sq_dev / max(num_rows, 1))
                )
            )
    return stats


def _quarter_index(date_col: Column) -> Column:
    return F.year(date_col) * 4 + F.quarter(date_col) - 1
