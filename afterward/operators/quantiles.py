"""Exact quantiles and moments for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task. This module counts the values first and
then ranks them using ``with_running_totals``, so neither a frequent value nor a large group is a bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.operators.ordering import with_running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def long_form(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``(feature, value)`` rows so that they can all be processed in one pass."""
    if not columns:
        return df.select(
            *keep,
            F.lit("").alias("feature"),
            F.lit(None).cast(value_type).alias("value"),
        ).limit(0)
    cast_df = df.selectExpr(
        *keep, *[f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns]
    )
    return cast_df.unpivot(list(keep), None, "feature", "value")


def compute_distribution(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its count ``n`` and running totals.

    Group the result by the same columns and apply the aggregates below.
    """
    counts = (
        df.filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("n"))
    )
    return with_cumulative_counts(counts, group_cols)


def with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add the running totals of ``compute_distribution`` to values that are already counted in column ``n``."""
    measures = {"n": F.col("n"), "mass": F.zeroifnull(F.col("n") * F.col("value"))}
    return with_running_totals(counts, ["value", *tie_breakers], measures, group_cols)


def quantile(q: float) -> Column:
    """Return an aggregate for the value at zero-based position ``q * (n - 1)``, with linear interpolation."""
    position = (F.col("n_total") - 1) * q
    lower = F.min(F.when(F.col("n_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("n_so_far") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position % 1)


def quartiles() -> list[Column]:
    """Return aggregates for ``q25``, ``q50`` and ``q75``."""
    return [quantile(q).alias(name) for name, q in QUARTILES.items()]


def mean() -> Column:
    """Return an aggregate for the mean."""
    return F.try_divide(F.sum(F.col("n") * F.col("value")), F.sum("n"))


def sample_stddev() -> Column:
    """Return an aggregate for the sample standard deviation, which is null for fewer than two values."""
    deviation = F.col("value") - F.try_divide("mass_total", "n_total")
    return F.sqrt(
        F.try_divide(F.sum(F.col("n") * deviation * deviation), F.sum("n") - 1)
    )


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has non-null values."""
    medians_df = (
        compute_distribution(long_form(df, columns), ["feature"])
        .groupBy("feature")
        .agg(quantile(0.5))
    )
    return dict(medians_df.collect())
