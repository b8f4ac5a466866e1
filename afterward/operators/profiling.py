"""Column profiling. All columns are profiled in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import finite_or_null
from afterward.operators import quantiles
from afterward.operators.missing import split_columns_by_type
from afterward.operators.quantiles import QUARTILES, long_form
from afterward.sources.tables import create_small_dataframe

# Numbers are rounded to this many decimals before counting distinct values.
DISTINCT_DECIMALS = 9
# Sketch sizes: distinct counts have a standard error of 0.8%, and quartiles have a rank error of at most 0.1%.
DISTINCT_SKETCH_BITS = 14
QUARTILE_ACCURACY = 1_000
# Maximum length of a box plot whisker, as a multiple of the interquartile range.
WHISKER_IQR_MULTIPLIER = 1.5


def compute_column_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``is_numeric``, ``row_count``, ``missing_count`` and exact ``unique_values`` for each column."""
    return _aggregate_per_column(
        df,
        columns,
        _compute_value_counts(df, columns).groupBy("feature").agg(*_count_aggregates()),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``compute_column_counts`` plus mean, sample stddev, min, max and exact quartiles for numeric columns."""
    distribution = quantiles.with_cumulative_counts(
        _compute_value_counts(df, columns), ["feature"], tie_breakers=["text"]
    )
    stats = distribution.groupBy("feature").agg(
        *_count_aggregates(),
        quantiles.mean().alias("mean"),
        quantiles.sample_stddev().alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *quantiles.quartiles(),
    )
    return _aggregate_per_column(df, columns, stats)


def kind() -> Column:
    """Return the data type label for a ``profile_columns`` row: 'numeric' or 'text'."""
    return F.when(F.col("is_numeric"), "numeric").otherwise("text")


def build_feature_profile(features: DataFrame) -> DataFrame:
    """Report each column's data type, missing values, distinct count and summary statistics."""
    return profile_columns(features, features.columns).select(
        F.col("feature").alias("feature_name"),
        kind().alias("data_type"),
        "missing_count",
        F.try_divide(F.col("missing_count") * 100, "row_count").alias(
            "missing_percentage"
        ),
        *("unique_values", "mean", "std", "min", "max", *QUARTILES),
    )


def get_non_constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that have at least two distinct non-null values."""
    flags = df.selectExpr(
        *[f"min(`{name}`) < max(`{name}`)" for name in columns]
    ).first()
    return [name for name, is_non_constant in zip(columns, flags) if is_non_constant]


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns with an exact mean, min and max, and an approximate distinct count and quartiles.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    # Adding 0 turns a negative zero into a positive one before it is hashed.
    normalized = F.rint(F.col("value") * 10.0**DISTINCT_DECIMALS) + 0.0
    grouped = long_form(df, columns).groupBy("feature")
    return grouped.agg(
        F.count("*").alias("row_count"),
        _approximate_distinct(
            F.when(F.isnotnull("value"), F.xxhash64(normalized))
        ).alias("unique_values"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *_approximate_quartiles(),
    )


def approximate_lab_profile(labs: DataFrame) -> DataFrame:
    """Profile each lab test with exact counts, plus approximate distinct stays and quartiles of the finite values."""
    grouped = labs.withColumn("value", finite_or_null("test_value")).groupBy(
        "test_name"
    )
    return grouped.agg(
        F.count("*").alias("test_count"),
        F.count("value").alias("value_count"),
        _approximate_distinct(F.col("admission_id")).alias("distinct_stays"),
        *_approximate_quartiles(),
    )


def compute_box_plot_stats(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per class for each non-constant numeric column."""
    group_cols = ["feature", "label"]
    distribution = quantiles.compute_distribution(
        long_form(df, columns, keep=[label_col]).withColumnRenamed(label_col, "label"),
        group_cols,
    )
    value = F.col("value")
    quartiles_df = distribution.groupBy(*group_cols).agg(*quantiles.quartiles())
    non_constant = (
        distribution.groupBy("feature")
        .agg((F.min(value) < F.max(value)).alias("varies"))
        .filter("varies")
    )
    iqr_margin = (F.col("q75") - F.col("q25")) * WHISKER_IQR_MULTIPLIER
    is_inlier = value.between(F.col("q25") - iqr_margin, F.col("q75") + iqr_margin)
    # Safe to broadcast: both tables have at most two rows per profiled column.
    joined = distribution.join(F.broadcast(quartiles_df), group_cols).join(
        F.broadcast(non_constant), "feature", "left_semi"
    )
    stats = joined.groupBy(*group_cols, *QUARTILES).agg(
        F.sum("n").alias("value_count"),
        F.least(F.min(F.when(is_inlier, value)), F.col("q25")).alias("whisker_low"),
        F.greatest(F.max(F.when(is_inlier, value)), F.col("q75")).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("outlier_count"),
    )
    return stats.select(
        *group_cols,
        "value_count",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def _compute_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count all ``rows`` and non-null rows (``n``) per column and distinct ``value`` (``text`` if non-numeric)."""
    numeric_cols, _ = split_columns_by_type(df, columns)
    non_numeric_cols = [name for name in columns if name not in numeric_cols]
    numeric_exprs = ["double(NULL)"] * len(non_numeric_cols) + [
        f"double(`{name}`)" for name in numeric_cols
    ]
    text_exprs = [
        F.expr(f"if(_position = {position}, string(`{name}`), NULL)")
        for position, name in enumerate(non_numeric_cols)
    ]
    text = F.coalesce(*text_exprs, F.lit(None).cast("string"))
    # Identify columns by position until after the aggregation, which is much cheaper than grouping by name.
    exploded = df.selectExpr(
        "*", f"posexplode(array({', '.join(numeric_exprs)})) AS (_position, _number)"
    )
    grouped = exploded.groupBy(
        "_position", F.col("_number").alias("value"), text.alias("text")
    )
    counts = grouped.agg(F.count("*").alias("rows")).withColumn(
        "feature", F.get(F.lit(non_numeric_cols + numeric_cols), "_position")
    )
    return counts.withColumn("n", F.expr("if(value IS NULL AND text IS NULL, 0, rows)"))


def _count_aggregates() -> list[Column]:
    distinct_key = F.when(
        F.col("n") > 0, F.struct(F.round("value", DISTINCT_DECIMALS), "text")
    )
    return [
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("n")).alias("missing_count"),
        F.count_distinct(distinct_key).alias("unique_values"),
    ]


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], stats: DataFrame
) -> DataFrame:
    """Return one row of statistics per column, even if the input is empty."""
    numeric_cols, _ = split_columns_by_type(df, columns)
    column_types = [(name, name in numeric_cols) for name in columns]
    columns_df = create_small_dataframe(
        df.sparkSession, column_types, "feature string, is_numeric boolean"
    )
    # Safe to broadcast: at most one row per profiled column.
    joined = columns_df.join(F.broadcast(stats), "feature", "left")
    return joined.fillna(0, ["row_count", "missing_count", "unique_values"])


def _approximate_distinct(integer_col: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(integer_col, DISTINCT_SKETCH_BITS))


def _approximate_quartiles() -> list[Column]:
    sketch = F.percentile_approx("value", list(QUARTILES.values()), QUARTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(QUARTILES)]
