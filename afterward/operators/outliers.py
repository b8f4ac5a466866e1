"""Outlier detection by interquartile range (IQR) or z-score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import finite_or_null, holds
from afterward.operators import quantiles
from afterward.operators.joins import lookup

METHODS = ("iqr", "zscore")
DEFAULT_THRESHOLD = 3.0
# Values this close to a bound count as inliers, so floating-point error cannot change the result.
TOLERANCE = 1e-9

# Inclusive length-of-stay bounds, in days, for the training data.
MIN_STAY_DAYS, MAX_STAY_DAYS = 1, 30


def compute_outlier_bounds(
    df: DataFrame, group_col: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the ``<method>_low`` and ``<method>_high`` bounds of ``value`` per group, for both methods."""
    grouped = quantiles.compute_distribution(df, [group_col]).groupBy(group_col)
    stats = grouped.agg(
        quantiles.quantile(0.25).alias("q25"),
        quantiles.quantile(0.75).alias("q75"),
        quantiles.mean().alias("mean"),
        quantiles.sample_stddev().alias("deviation"),
    )
    iqr_margin = (F.col("q75") - F.col("q25")) * threshold + TOLERANCE
    zscore_margin = F.col("deviation") * threshold + TOLERANCE
    return stats.select(
        group_col,
        (F.col("q25") - iqr_margin).alias("iqr_low"),
        (F.col("q75") + iqr_margin).alias("iqr_high"),
        (F.col("mean") - zscore_margin).alias("zscore_low"),
        (F.col("mean") + zscore_margin).alias("zscore_high"),
    )


def lab_limits(labs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Compute outlier bounds from each lab test's finite values. Rows with a null test name form their own group."""
    return compute_outlier_bounds(
        labs.select("test_name", finite_or_null("test_value").alias("value")),
        "test_name",
        threshold,
    )


def flag_lab_outliers(labs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add the ``by_iqr`` and ``by_zscore`` outlier flags, using the bounds for each row's test."""
    value = finite_or_null("test_value")
    flags = {
        f"by_{method}": _is_out_of_bounds(
            value, F.col(f"{method}_low"), F.col(f"{method}_high")
        )
        for method in METHODS
    }
    return (
        lookup(labs, bounds, "test_name", match_null=True)
        .withColumns(flags)
        .select(*labs.columns, *flags)
    )


def drop_outliers(
    df: DataFrame,
    columns: Sequence[str],
    method: str = "iqr",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Drop rows with an outlier in any of the given columns. Nulls are not outliers.

    Columns with equal lower and upper bounds are skipped, since all but the dominant value would be dropped.
    """
    bounds = compute_outlier_bounds(
        quantiles.long_form(df, columns), "feature", threshold
    )
    for name, low, high in bounds.select(
        "feature", f"{method}_low", f"{method}_high"
    ).collect():
        if low is not None and high - low > 3 * TOLERANCE:
            df = df.filter(~_is_out_of_bounds(F.col(name), F.lit(low), F.lit(high)))
    return df


def filter_by_stay_length(
    stays: DataFrame, min_days: int = MIN_STAY_DAYS, max_days: int = MAX_STAY_DAYS
) -> DataFrame:
    """Keep stays whose ``length_of_stay`` is between ``min_days`` and ``max_days``, inclusive."""
    return stays.filter(F.col("length_of_stay").between(min_days, max_days))


def _is_out_of_bounds(value: Column, low: Column, high: Column) -> Column:
    return holds(~value.between(low, high))
