"""Measure feature drift between scored records and the model's training baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.operators.joins import lookup
from afterward.operators.ordering import with_running_totals

SORT_COLUMNS = ("number", "text")
VALUE_KEYS = ("feature", *SORT_COLUMNS)


def build_drift_report(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Report the record, null and unseen-value counts and the drift ``distance`` per ``period`` and feature.

    The distance compares the distributions of non-null values: total variation distance for categorical features
    and the Kolmogorov-Smirnov statistic for numeric ones. Both only need evaluating at the values observed in a
    period, so the baseline's values are never replicated per period.
    """

    def count_values(df: DataFrame, *group_columns: str) -> DataFrame:
        structs = [
            f"named_struct('feature', '{name}', 'number', double({name}), 'text', '')"
            for name in numeric
        ]
        structs += [
            f"named_struct('feature', '{name}', 'number', 0D, 'text', string({name}))"
            for name in categorical
        ]
        counts = (
            df.selectExpr(*group_columns, f"inline(array({', '.join(structs)}))")
            .groupBy(*group_columns, *VALUE_KEYS)
            .count()
        )
        return counts.withColumn(
            "filled", F.expr("if(number IS NULL OR text IS NULL, 0, count)")
        )

    current_totals = with_running_totals(
        count_values(current_df, period),
        SORT_COLUMNS,
        {"filled": F.col("filled")},
        [period, "feature"],
    )
    # Add unseen values to the baseline with a count of 0, so they also get running totals.
    all_values = (
        count_values(baseline_df)
        .select(*VALUE_KEYS, "filled")
        .union(current_totals.select(*VALUE_KEYS, F.lit(0)))
    )
    baseline_counts = all_values.groupBy(*VALUE_KEYS).agg(
        F.sum("filled").alias("usual")
    )
    baseline_totals = with_running_totals(
        baseline_counts, SORT_COLUMNS, {"usual": F.col("usual")}, ["feature"]
    )

    pmf_diff = F.expr(
        "try_divide(filled, filled_total) - try_divide(usual, usual_total)"
    )
    cdf_diff = F.expr(
        "try_divide(filled_so_far, filled_total) - try_divide(usual_so_far, usual_total)"
    )
    is_numeric = F.col("feature").isin(list(numeric))
    distance = F.when(
        is_numeric, F.max(F.greatest(F.abs(cdf_diff), F.abs(cdf_diff - pmf_diff)))
    ).otherwise(F.sum(F.greatest(pmf_diff, F.lit(0.0))))
    return (
        lookup(current_totals, baseline_totals, VALUE_KEYS)
        .groupBy(period, "feature")
        .agg(
            F.when(is_numeric, "numeric").otherwise("categorical").alias("kind"),
            F.sum("count").alias("requests"),
            F.sum(F.col("count") - F.col("filled")).alias("missing_count"),
            F.sum(F.when(F.col("usual") == 0, F.col("filled")).otherwise(0)).alias(
                "unseen_count"
            ),
            F.when(F.max("usual_total") > 0, distance).alias("distance"),
        )
    )
