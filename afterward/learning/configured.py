"""Training pipeline steps for hospital stays, configured through ``Settings``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.learning import tuning
from afterward.learning.isolation import with_anomaly_scores
from afterward.learning.settings import Settings
from afterward.learning.steps import (
    Design,
    FillMissing,
    FlagMissing,
    MapCodes,
    Products,
    Standardize,
)
from afterward.learning.training_set import TrainingSet
from afterward.operators import (
    encoding,
    missing,
    outliers,
    resampling,
    significance,
    splits,
)
from afterward.operators.labels import STAY_LABEL
from afterward.session import run_concurrently
from afterward.sources.scratch import materialize_as_parquet

KEY = "admission_id"


def split_stays(stays_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter stays according to the settings and add the ``split`` column."""
    stays_df = outliers.filter_by_stay_length(
        stays_df, settings.min_los, settings.max_los
    )
    if settings.handle_missing == "drop":
        stays_df = missing.drop_incomplete(
            stays_df, settings.numerical + settings.categorical
        )
    stays_df = materialize_as_parquet(stays_df)
    fractions = (settings.test_share, settings.validation_share)
    if settings.split == "temporal":
        return splits.with_temporal_split(stays_df, [KEY], *fractions)
    return splits.stratified_split(stays_df, KEY, STAY_LABEL, *fractions, settings.seed)


def remove_outliers(df: DataFrame, settings: Settings) -> DataFrame:
    """Drop rows that are outliers in the numeric features, using the configured method."""
    if settings.outlier_method == "none":
        return df
    if settings.outlier_method == "isolation":
        imputed_df = missing.impute(
            df.select(KEY, *settings.numerical), settings.numerical
        )
        outliers_df = with_anomaly_scores(
            imputed_df, KEY, settings.numerical, seed=settings.seed
        ).filter("is_outlier")
        return df.join(outliers_df, KEY, "left_anti")
    return outliers.drop_outliers(
        df, settings.numerical, settings.outlier_method, settings.outlier_threshold
    )


def fit_design(df: DataFrame, settings: Settings) -> Design:
    """Fit imputation, scaling, interaction and polynomial terms, and categorical encoding on the training data."""
    numeric_cols = list(settings.numerical)
    categorical_cols = settings.categorical
    imputer = FillMissing(values=missing.stand_ins(df, numeric_cols + categorical_cols))
    steps = [imputer]
    imputed_df = imputer.transform(df)
    if settings.scale:
        steps.append(
            Standardize(moments=encoding.compute_moments(imputed_df, numeric_cols))
        )

    polynomial_terms = encoding.get_polynomial_terms(
        numeric_cols, settings.polynomial_degree
    )
    terms = list(
        {
            tuple(sorted(term)): term
            for term in [*settings.interactions, *polynomial_terms]
        }.values()
    )
    if terms:
        steps.append(Products(terms=terms))
        numeric_cols += map(encoding.term_name, terms)
    if settings.handle_missing == "flag":
        steps.insert(0, FlagMissing(columns=settings.numerical))
        numeric_cols += [f"{name}_missing" for name in settings.numerical]

    if settings.encoding == "onehot":
        return Design(
            steps,
            numeric_cols,
            encoding.fit_one_hot_levels(imputed_df, categorical_cols),
        )
    return Design(
        [*steps, _fit_category_encoder(imputed_df, settings)],
        numeric_cols + categorical_cols,
    )


def select_inputs(design: Design, df: DataFrame, settings: Settings) -> Design:
    """Restrict the design to the top-ranked features, using the configured selection method."""
    if settings.selection_method == "none":
        return design
    values = design.long_form(df, STAY_LABEL)
    indicators = design.indicator_counts(df, STAY_LABEL)
    ranking = significance.rank_features(
        values, indicators, STAY_LABEL, settings.features_to_select, binned=True
    )
    return design.keeping(
        significance.get_selected_features(ranking, settings.selection_method)
    )


def fit_preprocessing(df: DataFrame, settings: Settings) -> Design:
    """Fit all preprocessing on the training data: ``fit_design``, then ``select_inputs``."""
    return select_inputs(fit_design(df, settings), df, settings)


def prepare_folds(
    train_df: DataFrame, num_folds: int, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Add a stratified ``fold`` column and return the rebalanced rows for fitting and the original rows for scoring."""
    df = splits.with_stratified_folds(
        train_df, KEY, STAY_LABEL, num_folds, settings.seed
    )
    return (
        df
        if settings.imbalance_method == "none"
        else materialize_as_parquet(_rebalance_classes(df, settings))
    ), df


def cross_validate(
    balanced_df: DataFrame,
    original_df: DataFrame,
    candidates: Sequence[tuning.Candidate],
    num_folds: int,
    settings: Settings,
) -> list[tuning.Trial]:
    """Evaluate the candidates on each fold from ``prepare_folds``.

    Target encoding and feature selection use the labels, so preprocessing is refitted without each held-out fold
    to avoid target leakage.
    """

    def evaluate(fold: int) -> list[tuning.Trial]:
        is_held_out = F.col("fold") == fold
        design = fit_preprocessing(original_df.filter(~is_held_out), settings)
        training, validation = (
            TrainingSet.of(df, design, STAY_LABEL, keep=["fold"])
            for df in (
                balanced_df.filter(~is_held_out),
                original_df.filter(is_held_out),
            )
        )
        return tuning.cross_validate(
            training, validation, candidates, [fold], settings.seed
        )

    trials_by_fold = run_concurrently(
        original_df.sparkSession, [partial(evaluate, fold) for fold in range(num_folds)]
    )
    return [
        tuning.Trial(
            trials[0].candidate,
            sum(t.row_count for t in trials),
            [t.mean_auc for t in trials],
        )
        for trials in zip(*trials_by_fold)
    ]


def build_candidates(settings: Settings) -> list[tuning.Candidate]:
    """Build the hyperparameter candidates for random or grid search."""
    if settings.search == "random":
        return tuning.sample_candidates(
            settings.models, settings.search_draws, settings.seed
        )
    return tuning.grid(settings.models)


def _fit_category_encoder(df: DataFrame, settings: Settings) -> MapCodes:
    """Fit a label or target encoder. Unseen categories map to -1 or the overall positive rate, respectively."""
    if settings.encoding == "label":
        codes_df = encoding.fit_label_codes(df, settings.categorical)
        default = -1.0
    else:
        codes_df = encoding.target_codes(df, settings.categorical, STAY_LABEL)
        (default,) = df.select(F.avg(STAY_LABEL)).first()
    return MapCodes(codes=encoding.get_code_mappings(codes_df), default=default)


def _rebalance_classes(df: DataFrame, settings: Settings) -> DataFrame:
    method = settings.imbalance_method
    if method.startswith("random_"):
        resample = (
            resampling.oversample
            if method == "random_oversample"
            else resampling.undersample
        )
        return resample(df, KEY, STAY_LABEL, settings.seed)

    generate_samples = resampling.smote if method == "smote" else resampling.adasyn
    null_flags = F.struct(*[F.isnull(name).alias(name) for name in settings.numerical])
    imputed_df = missing.impute(
        df.withColumn("_was_missing", null_flags), settings.numerical
    )
    synthetic_df = generate_samples(
        imputed_df, KEY, STAY_LABEL, settings.numerical, settings.seed, within="fold"
    )
    # Synthetic rows inherit their base row's nulls. Otherwise models would learn that only real rows have nulls.
    masked_cols = {
        name: F.when(~F.col("_was_missing")[name], F.col(name))
        for name in settings.numerical
    }
    return resampling.append_synthetic_samples(
        df, synthetic_df.withColumns(masked_cols)
    )
