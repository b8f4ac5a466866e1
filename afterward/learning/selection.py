"""Model-based feature ranking and selection. All results are reported per feature."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from afterward.learning.logistic import ModelVariant, fit_variants
from afterward.learning.training_set import TrainingSet
from afterward.sources.tables import create_small_dataframe

FEATURES_TO_KEEP = 15
# Coefficients whose magnitudes are within this tolerance are tied.
TIE_TOLERANCE = 1e-9

# The inverse regularisation strengths of the L1 path, and the minimum coefficient magnitude for selection.
L1_PATH = ("0.01", "0.1", "1", "10")
SELECTION_THRESHOLD = 1e-5

HISTOGRAM_BINS = 20


def build_importance_table(
    spark: SparkSession, names: Sequence[str], importances: np.ndarray
) -> DataFrame:
    """Return each feature's ``importance`` and ``rank``, where rank 1 is the most important."""
    importance_by_name = dict(zip(names, importances.tolist()))
    rows = [
        (name, importance_by_name[name], rank)
        for name, rank in _rank_features(importance_by_name).items()
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, rank int"
    )


def compare_importances(
    spark: SparkSession,
    names: Sequence[str],
    rf_importances: np.ndarray,
    et_importances: np.ndarray,
) -> DataFrame:
    """Compare random forest and extra trees importances, with their mean, correlation and a histogram of the former."""
    mean = (rf_importances + et_importances) / 2
    ranks = _rank_features(dict(zip(names, mean)))
    correlation = (
        float(np.corrcoef(rf_importances, et_importances)[0, 1])
        if np.ptp(rf_importances) and np.ptp(et_importances)
        else None
    )
    rf_scaled = (rf_importances - rf_importances.min()) / (np.ptp(rf_importances) or 1)
    bins = np.minimum(rf_scaled * HISTOGRAM_BINS, HISTOGRAM_BINS - 1).astype(int) + 1
    rows = [
        (
            name,
            rf_importances[i],
            et_importances[i],
            mean[i],
            ranks[name],
            correlation,
            bins[i],
            (bins == bins[i]).sum(),
        )
        for i, name in enumerate(names)
    ]
    return create_small_dataframe(
        spark,
        sorted(rows, key=lambda row: ranks[row[0]]),
        "feature string, importance_rf double, importance_et double, avg_importance double, rank int, "
        "correlation double, histogram_bin int, bin_count int",
    )


def recursive_feature_elimination(
    standardized: TrainingSet, n_features_to_select: int = FEATURES_TO_KEEP
) -> DataFrame:
    """Repeatedly fit a logistic model and drop its weakest feature until ``n_features_to_select`` remain.

    Selected features have ``ranking`` 1, the last feature dropped has 2, and so on. Each fit is warm-started
    from the previous one.
    """
    names, dropped, weights = standardized.names, [], None
    while len(names) - len(dropped) > n_features_to_select:
        (weights,) = fit_variants(
            standardized, [ModelVariant(ignored=tuple(dropped))], weights
        )
        magnitudes = {
            index: abs(weights[index])
            for index in range(len(names))
            if index not in dropped
        }
        weakest = [
            index
            for index, magnitude in magnitudes.items()
            if magnitude <= min(magnitudes.values()) + TIE_TOLERANCE
        ]
        dropped.append(min(weakest, key=names.__getitem__))
    ranking = {index: rank for rank, index in enumerate(reversed(dropped), start=2)}
    rows = [
        (name, index not in ranking, ranking.get(index, 1))
        for index, name in enumerate(names)
    ]
    return create_small_dataframe(
        standardized.rows.sparkSession,
        rows,
        "feature string, selected boolean, ranking int",
    )


def l1_path(standardized: TrainingSet, c_values: Sequence[str] = L1_PATH) -> DataFrame:
    """Return each feature's L1-regularised coefficient and whether it is selected, for each value of ``c``."""
    coefficient_path = fit_variants(
        standardized, [ModelVariant(float(c), "l1") for c in c_values]
    )[:, :-1]
    selection_masks = np.abs(coefficient_path) >= SELECTION_THRESHOLD
    rows = [
        (Decimal(c), name, coefficient, selected, mask.sum())
        for c, coefficients, mask in zip(c_values, coefficient_path, selection_masks)
        for name, coefficient, selected in zip(standardized.names, coefficients, mask)
    ]
    schema = "c decimal(4,2), feature string, coefficient double, selected boolean, selected_count int"
    return create_small_dataframe(standardized.rows.sparkSession, rows, schema)


def _rank_features(scores: Mapping[str, float]) -> dict[str, int]:
    sorted_names = sorted(scores, key=lambda name: (-scores[name], name))
    return {name: rank for rank, name in enumerate(sorted_names, start=1)}
