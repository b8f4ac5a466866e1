"""Hyperparameter tuning by cross-validated AUC."""

import json
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from statistics import fmean

from pyspark.ml import Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.draws import DEFAULT_SEED
from afterward.learning.classifiers import (
    MODEL_FAMILIES,
    TREES,
    get_min_leaf_size,
    staged_scores,
)
from afterward.learning.logistic import ModelVariant, fit_variants, score_held_out
from afterward.learning.steps import PROBABILITY_COLUMN, feature_vector
from afterward.learning.training_set import TrainingSet
from afterward.operators import metrics
from afterward.session import run_concurrently
from afterward.sources.tables import create_small_dataframe

# Maps each model family to a parameter grid, keyed by the arguments of its fit function in ``classifiers``.
type Grids = Mapping[str, Mapping[str, Sequence]]

# Predefined search spaces. A depth of 30 is the closest MLlib allows to unlimited.
LOGISTIC_GRID: Grids = {"logistic": {"c": (0.1, 1.0, 10.0), "penalty": ("l1", "l2")}}
TREE_GRIDS: Grids = {
    "random_forest": {
        "trees": (100, 200, 300),
        "max_depth": (10, 20, 30),
        "min_split_rows": (2, 5, 10),
        "min_leaf_rows": (1, 2, 4),
    },
    "boosted_trees": {
        "trees": (100, 200, 300),
        "max_depth": (3, 6, 10),
        "learning_rate": (0.01, 0.1, 0.2),
        "row_share": (0.8, 0.9, 1.0),
        "column_share": (0.8, 0.9, 1.0),
    },
}
SEARCH_FOLDS = 5
SEARCH_ITERATIONS = 50


@dataclass(frozen=True)
class Candidate:
    """A model family and one hyperparameter combination."""

    family: str
    settings: Mapping[str, float | int | str]

    def fit(self, training_set: TrainingSet, seed: int = DEFAULT_SEED) -> Transformer:
        """Fit the model on the training set. Only tree models use the seed."""
        seed_kwargs = {} if self.family == "logistic" else {"seed": seed}
        return MODEL_FAMILIES[self.family](
            training_set, **{**seed_kwargs, **self.settings}
        )


@dataclass(frozen=True)
class Trial:
    """A candidate and its per-fold validation AUCs, with ``row_count`` rows across all folds."""

    candidate: Candidate
    row_count: int
    fold_aucs: Sequence[float]

    @property
    def mean_auc(self) -> float:
        """The mean AUC across folds."""
        return fmean(self.fold_aucs)


def grid(grids: Grids) -> list[Candidate]:
    """Return a candidate for every hyperparameter combination of each family, in the order given."""
    return [
        Candidate(family, dict(zip(param_grid, values)))
        for family, param_grid in grids.items()
        for values in product(*param_grid.values())
    ]


def sample_candidates(
    grids: Grids, num_samples: int, seed: int = DEFAULT_SEED
) -> list[Candidate]:
    """Sample candidates from the grids without replacement, split evenly across model families."""
    rng, sampled = random.Random(seed), []
    family_grids = sorted(
        (grid({family: param_grid}) for family, param_grid in grids.items()), key=len
    )
    for i, candidates in enumerate(family_grids):
        sampled += rng.sample(
            candidates,
            min(
                len(candidates), (num_samples - len(sampled)) // (len(family_grids) - i)
            ),
        )
    return sampled


def cross_validate(
    training_set: TrainingSet,
    validation_set: TrainingSet,
    candidates: Sequence[Candidate],
    folds: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> list[Trial]:
    """Score each candidate on each fold of ``validation_set`` after fitting on the other folds of ``training_set``.

    The two sets differ when the training data is resampled. Logistic candidates share data scans. For ensembles
    that differ only in tree count, only the largest is fitted and the others are scored using its first N trees.
    """
    if min(validation_set.positives, validation_set.negatives) < len(folds):
        raise ValueError(
            f"{len(folds)} folds need at least {len(folds)} rows of each class"
        )
    linear = [candidate for candidate in candidates if candidate.family == "logistic"]
    trees = [candidate for candidate in candidates if candidate.family != "logistic"]
    aucs = _compute_logistic_aucs(
        training_set, validation_set, linear, folds
    ) + _compute_tree_aucs(training_set, validation_set, trees, folds, seed)
    return [
        Trial(candidate, validation_set.size, fold_aucs)
        for candidate, fold_aucs in zip(linear + trees, batched(aucs, len(folds)))
    ]


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean AUC, taking the first in a tie."""
    return max(trials, key=lambda trial: trial.mean_auc)


def get_best_trial_per_family(trials: Sequence[Trial]) -> list[Trial]:
    """Return the best trial for each model family, as chosen by ``get_best_trial``."""
    families = dict.fromkeys(trial.candidate.family for trial in trials)
    return [
        get_best_trial([trial for trial in trials if trial.candidate.family == family])
        for family in families
    ]


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Build a DataFrame with one row per trial and its hyperparameters as JSON."""
    best_trial = get_best_trial(trials)
    rows = [
        (
            trial.candidate.family,
            json.dumps(trial.candidate.settings),
            trial.fold_aucs,
            trial.mean_auc,
            trial is best_trial,
        )
        for trial in trials
    ]
    schema = "model string, settings string, fold_aucs array<double>, mean_auc double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def _compute_logistic_aucs(
    training_set: TrainingSet,
    validation_set: TrainingSet,
    candidates: Sequence[Candidate],
    folds: Sequence[int],
) -> list[float]:
    if not candidates:
        return []
    variants = [
        ModelVariant(**candidate.settings, held_out=fold)
        for candidate in candidates
        for fold in folds
    ]
    scored_df = score_held_out(
        validation_set, variants, fit_variants(training_set, variants)
    )
    group_cols = ["c", "penalty", "fold"]
    auc_rows = metrics.auc(scored_df, "label", group_cols, "probability").collect()
    aucs = {ModelVariant(row.c, row.penalty, row.fold): row.auc for row in auc_rows}
    return [aucs[variant] for variant in variants]


def _compute_tree_aucs(
    training_set: TrainingSet,
    validation_set: TrainingSet,
    candidates: Sequence[Candidate],
    folds: Sequence[int],
    seed: int,
) -> list[float]:
    if not candidates:
        return []
    spark = validation_set.rows.sparkSession
    train_splits = dict(
        zip(
            folds,
            run_concurrently(
                spark, [partial(training_set.without_fold, fold) for fold in folds]
            ),
        )
    )
    validation_df = validation_set.rows.withColumn(
        "features", feature_vector(validation_set.shape[0], len(validation_set.names))
    )

    tree_counts = defaultdict(set)
    for config, num_trees in map(_get_tree_config_and_count, candidates):
        tree_counts[config].add(num_trees)

    def evaluate_fold(config: tuple[str, frozenset], fold: int) -> dict[int, float]:
        (family, params), (*smaller_counts, max_count) = config, sorted(
            tree_counts[config]
        )
        ensemble = Candidate(family, dict(params, trees=max_count)).fit(
            train_splits[fold], seed
        )
        fold_df = validation_df.filter(F.col("fold") == fold)
        stages = (
            staged_scores(ensemble, fold_df, smaller_counts) if smaller_counts else []
        )
        aucs = {num_trees: _auc(scored_df, "score") for num_trees, scored_df in stages}
        return aucs | {max_count: _auc(ensemble.transform(fold_df), PROBABILITY_COLUMN)}

    runs = list(product(tree_counts, folds))
    aucs_by_run = dict(
        zip(
            runs,
            run_concurrently(spark, [partial(evaluate_fold, *run) for run in runs]),
        )
    )
    return [
        aucs_by_run[config, fold][num_trees]
        for config, num_trees in map(_get_tree_config_and_count, candidates)
        for fold in folds
    ]


def _get_tree_config_and_count(
    candidate: Candidate,
) -> tuple[tuple[str, frozenset], int]:
    """Split an ensemble candidate into a hashable per-tree configuration and its tree count."""
    params = dict(candidate.settings)
    num_trees = params.pop("trees", TREES)
    limits = {
        name: params.pop(name)
        for name in ("min_leaf_rows", "min_split_rows")
        if name in params
    }
    return (
        candidate.family,
        frozenset(dict(params, min_leaf_rows=get_min_leaf_size(**limits)).items()),
    ), num_trees


def _auc(scored_df: DataFrame, score_col: str) -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, numBins=0
    ).evaluate(scored_df)
