"""Logistic regression that fits any number of models on the same dataset at once.

One scan aggregates the loss, gradient and Hessian of every model, and Newton's method (Lee, Sun and Saunders,
2014, for the L1 penalty) needs about six scans in total. MLlib's estimator takes over twenty per model, or six
hundred for a cross-validated grid of thirty, and stops short of the optimum if features have extreme values.
The cost per row depends on the number of numeric and categorical columns, not on their cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterward.functions.arrays import to_matrix
from afterward.functions.columns import logistic_probability
from afterward.learning.curvature import Curvature, l1_step, l2_step
from afterward.learning.training_set import TrainingSet
from afterward.operators.joins import lookup
from afterward.session import register_module_by_value
from afterward.sources.tables import create_small_dataframe

register_module_by_value(__name__)

# A fit has converged when the predicted decrease from its next step is at most this fraction of the objective.
TOLERANCE = 1e-11
MAX_STEPS = 500
# Approximate limit on the number of sums a task holds. Wide models are fitted in smaller groups per scan.
MAX_SUMS_PER_SCAN = 4_000_000
NO_HOLDOUT_FOLD = -1


@dataclass(frozen=True)
class ModelVariant:
    """The configuration of one model, with an optional held-out fold and ignored features.

    The model minimises ``c`` times the summed log loss plus a penalty on the coefficients, excluding the intercept:
    half the sum of their squares ('l2') or the sum of their absolute values ('l1'). The leading features are
    penalised as if they had been divided by their ``scales``.

    Setting ``as_of`` to a period gives a point-in-time fit: it uses only rows with ``usable_from <= as_of``, and
    labels them positive only if ``positive_from <= as_of``.
    """

    c: float = 1.0
    penalty: str = "l2"
    held_out: int = NO_HOLDOUT_FOLD
    ignored: tuple[int, ...] = ()
    scales: tuple[float, ...] = ()
    as_of: int | None = None

    def __post_init__(self):
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError(
                f"need a positive c and the penalty 'l1' or 'l2', not {self.c} and {self.penalty!r}"
            )

    def strengths(self, size: int) -> np.ndarray:
        """Return the regularisation strength for each of ``size`` coefficients, with the intercept last."""
        scales = np.concatenate(
            [self.scales, np.ones(size - len(self.scales) - 1), [0]]
        )
        return (scales if self.penalty == "l1" else scales**2) / self.c

    def objective(self, loss: float, weights: np.ndarray) -> float:
        """Return the summed log loss plus ``1 / c`` times the penalty."""
        return loss + self.strengths(len(weights)) @ (
            np.abs(weights) if self.penalty == "l1" else weights**2 / 2
        )

    def view(self, batch: pa.RecordBatch) -> tuple[np.ndarray | bool, np.ndarray]:
        """Return this model's training mask and labels for the batch."""
        train_mask = (
            self.held_out == NO_HOLDOUT_FOLD
            or batch["fold"].to_numpy() != self.held_out
        )
        if self.as_of is None:
            return train_mask, batch["label"].to_numpy()
        return (
            train_mask & (batch["usable_from"].to_numpy() <= self.as_of),
            batch["positive_from"].to_numpy() <= self.as_of,
        )


def fit_variants(
    training: TrainingSet,
    variants: Sequence[ModelVariant],
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit one row of coefficients per variant, with the intercept last. ``start`` is an optional warm start."""
    if start is None:
        start = np.append(
            np.zeros(len(training.names)),
            np.log(training.positives / training.negatives),
        )
    states = [_OptimizerState(variant, start) for variant in variants]
    models_per_scan = max(
        1, MAX_SUMS_PER_SCAN // (len(start) * (sum(training.shape) + 2))
    )
    with training.cached():
        for _ in range(MAX_STEPS):
            unconverged = [state for state in states if not state.finished]
            if not unconverged:
                return np.array([state.weights for state in states])
            for group in batched(unconverged, models_per_scan):
                results = _compute_loss_derivatives(
                    training,
                    [state.variant for state in group],
                    np.array([state.weights for state in group]),
                )
                for state, result in zip(group, results):
                    state.advance(*result)
    raise RuntimeError(f"the logistic fits did not converge in {MAX_STEPS} steps")


def compute_objectives(
    training: TrainingSet, variants: Sequence[ModelVariant], coefficients: np.ndarray
) -> list[float]:
    """Evaluate each variant's objective at its coefficients."""
    losses = [
        loss
        for loss, _, _ in _compute_loss_derivatives(training, variants, coefficients)
    ]
    return list(map(ModelVariant.objective, variants, losses, coefficients))


def score_with_model_table(
    encoded_df: DataFrame, models_df: DataFrame, on: str, shape: tuple[int, int]
) -> DataFrame:
    """Join encoded rows of a design's ``shape`` to a table of models with ``weights``, and add ``probability``."""
    joined_df = lookup(encoded_df, models_df, on, "inner")
    return joined_df.withColumn(
        "probability", logistic_probability("weights", *shape)
    ).drop("weights")


def score_held_out(
    training: TrainingSet, variants: Sequence[ModelVariant], coefficients: np.ndarray
) -> DataFrame:
    """Score each row with every variant that held out its ``fold``, adding ``c``, ``penalty`` and ``probability``."""
    models_df = create_small_dataframe(
        training.rows.sparkSession,
        [
            (variant.held_out, float(variant.c), variant.penalty, weights)
            for variant, weights in zip(variants, coefficients)
        ],
        "fold int, c double, penalty string, weights array<double>",
    )
    return score_with_model_table(training.rows, models_df, "fold", training.shape)


def _compute_loss_derivatives(
    training: TrainingSet, variants: Sequence[ModelVariant], weights: np.ndarray
) -> list[tuple[float, np.ndarray, Curvature]]:
    """Compute the loss, gradient and Hessian of each model in one scan."""
    size = weights.shape[1]
    flat_indices, sums = training.sparse_total(
        partial(_compute_batch_derivatives, variants, weights, training.shape)
    )
    coords = np.unravel_index(flat_indices, (len(weights), size + 1, size + 1))
    results = []
    for model in range(len(weights)):
        row, column, values = (
            array[coords[0] == model] for array in (*coords[1:], sums)
        )
        is_last_col = column == size
        *gradient, loss = np.bincount(row[is_last_col], values[is_last_col], size + 1)
        results.append(
            (
                loss,
                np.array(gradient),
                Curvature.from_triangle(
                    row[~is_last_col], column[~is_last_col], values[~is_last_col]
                ),
            )
        )
    return results


def _compute_batch_derivatives(
    variants: Sequence[ModelVariant],
    weights: np.ndarray,
    shape: tuple[int, int],
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices and values of each Hessian's upper triangle, with the gradient and loss as a last column.

    Rows are pre-aggregated by their combination of categorical levels. Each group then contributes to the
    entries for those levels.
    """
    (n_numeric, n_categorical), size = shape, weights.shape[1]
    numeric = np.column_stack(
        [to_matrix(batch["inputs"], n_numeric), np.ones(len(batch))]
    )
    levels = to_matrix(batch["levels"], n_categorical).astype(np.int64)
    order = np.lexsort(levels.T) if n_categorical else np.arange(len(batch))
    numeric = numeric[order]
    levels = levels[order]
    batch = batch.drop_columns(["inputs", "levels"]).take(order)
    is_group_start = np.append(True, (levels[1:] != levels[:-1]).any(axis=1))
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    levels = levels[is_group_start]

    dense_indices = np.append(np.arange(n_numeric), size - 1)
    upper, (first, second) = np.triu_indices(len(dense_indices)), np.triu_indices(
        n_categorical
    )
    level_groups, level_cols = np.nonzero(levels >= 0)
    pair_groups, pair_indices = np.nonzero(
        (levels[:, first] >= 0) & (levels[:, second] >= 0)
    )
    block_coords = [
        (np.append(dense_indices, size), size),
        (dense_indices[upper[0]], dense_indices[upper[1]]),
        (levels[level_groups, level_cols, None], np.append(dense_indices, size)),
        (
            levels[pair_groups, first[pair_indices]],
            levels[pair_groups, second[pair_indices]],
        ),
    ]
    term_indices = np.concatenate(
        [
            np.minimum(*coords) * (size + 1) + np.maximum(*coords)
            for coords in block_coords
        ],
        axis=None,
    )
    flat_indices, inverse = np.unique(term_indices, return_inverse=True)

    sums = []
    for variant, coefficients in zip(variants, weights):
        train_mask, label = variant.view(batch)
        margin = (
            numeric @ coefficients[dense_indices]
            + np.where(levels >= 0, coefficients[levels], 0).sum(axis=1)[group_ids]
        )
        log_normalizer = np.logaddexp(0, margin)
        probability = np.exp(margin - log_normalizer)
        residual = train_mask * (probability - label)
        weighted = (
            numeric * (train_mask * probability * np.exp(-log_normalizer))[:, None]
        )
        group_sums = np.column_stack(
            [
                np.add.reduceat(weighted, group_starts),
                np.add.reduceat(residual, group_starts),
            ]
        )
        loss = np.sum(train_mask * (log_normalizer - label * margin))
        values = [
            residual @ numeric,
            loss,
            (weighted.T @ numeric)[upper],
            group_sums[level_groups],
            group_sums[pair_groups, -2],
        ]
        sums.append(np.bincount(inverse, np.concatenate(values, axis=None)))
    return (
        np.arange(len(weights))[:, None] * (size + 1) ** 2 + flat_indices
    ).ravel(), np.concatenate(sums)


class _OptimizerState:
    """The state of Newton's method for one variant. ``weights`` is the next point to evaluate."""

    def __init__(self, variant: ModelVariant, start: np.ndarray):
        self.variant = variant
        self.free = ~np.isin(np.arange(len(start)), variant.ignored)
        self.weights = np.where(self.free, start, 0)
        self.best_weights = self.weights
        self.best_objective = np.inf
        self.promised, self.finished = np.inf, False

    def advance(self, loss: float, gradient: np.ndarray, hessian: Curvature) -> None:
        """Take a Newton step, or backtrack if the previous step increased the objective."""
        objective = self.variant.objective(loss, self.weights)
        if not objective <= self.best_objective * (1 + TOLERANCE):
            step_size = max(
                0.1,
                self.promised / (2 * (objective - self.best_objective + self.promised)),
            )
            self.weights = self.best_weights + step_size * (
                self.weights - self.best_weights
            )
            return
        self.best_weights, self.best_objective = self.weights.copy(), objective

        strengths = self.variant.strengths(len(self.free))[self.free]
        is_l1 = self.variant.penalty == "l1"
        hessian = hessian.among(self.free)
        step = (l1_step if is_l1 else l2_step)(
            self.weights[self.free], gradient[self.free], hessian, strengths
        )
        self.weights[self.free] += step
        self.promised = step @ (hessian @ step) + (0 if is_l1 else strengths @ step**2)
        self.finished = self.promised <= TOLERANCE * objective
