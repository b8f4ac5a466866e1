"""Univariate significance tests and feature selection scores for a 0/1 label.

Features are passed in long format, as ``(feature, value, label)`` rows, so a single aggregation
covers all of them. Features with fewer than two distinct values are excluded.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterward.functions import tails
from afterward.operators.joins import union_all
from afterward.operators.metrics import count_by_class, count_by_threshold
from afterward.sources.scratch import checkpointed

SIGNIFICANCE_LEVEL = 0.05
TOP_K_BY_FEATURE_TYPE = {"numeric": 6, "categorical": 4}
MISSING_CATEGORY = "Missing"
QUANTILE_BINS = 10
SELECTION_METHODS = ("mutual_info", "chi2", "f_score")


def t_tests(long_df: DataFrame, label: str) -> DataFrame:
    """Compute class means and standard deviations, Student's pooled t (class 0 minus class 1) and effect size."""
    moments = _compute_class_moments(long_df, label).filter("n0 > 0 AND n1 > 0")
    return moments.select(
        "feature",
        F.col("mean0").alias("mean_no_readmit"),
        F.col("mean1").alias("mean_readmit"),
        F.sqrt("variance0").alias("std_no_readmit"),
        F.sqrt("variance1").alias("std_readmit"),
        F.col("t").alias("t_statistic"),
        tails.t_test_p_value(F.col("t"), F.col("dof")).alias("t_p_value"),
        F.expr(
            "try_divide(abs(mean1 - mean0), sqrt((variance0 + variance1) / 2))"
        ).alias("effect_size"),
    )


def anova(long_df: DataFrame, label: str) -> DataFrame:
    """Compute the one-way ANOVA ``f_score`` and its ``p_value``. With two classes, F is t squared."""
    f_score = F.col("t") * F.col("t")
    return _compute_class_moments(long_df, label).select(
        "feature",
        f_score.alias("f_score"),
        tails.f_test_p_value(f_score, F.col("dof")).alias("p_value"),
    )


def rank_sum_tests(long_df: DataFrame, label: str) -> DataFrame:
    """Compute the Mann-Whitney U for class 0 and its asymptotic p-value, with tie and continuity corrections."""
    counts = count_by_threshold(
        long_df.filter("value IS NOT NULL"), label, ["feature"], "value"
    )
    tie_count = (F.col("positives") + F.col("negatives")).cast("double")
    n = (F.col("positives_total") + F.col("negatives_total")).cast("double")
    stats = counts.groupBy("feature").agg(
        F.sum("negatives").alias("n0"),
        F.sum("positives").alias("n1"),
        F.expr(
            "sum(negatives * (positives_total - positives_so_far + positives / 2))"
        ).alias("u_statistic"),
        # Equals n + 1 - sum(t^3 - t) / (n * (n - 1)), rearranged to avoid catastrophic cancellation.
        F.sum(
            F.try_divide(tie_count * (n - tie_count) * (n + tie_count), n * (n - 1))
        ).alias("spread"),
        F.count("*").alias("distinct_values"),
    )
    z = F.expr(
        "(abs(u_statistic - double(n0) * n1 / 2) - 0.5) / sqrt(double(n0) * n1 / 12 * spread)"
    )
    return stats.filter("distinct_values > 1 AND n0 > 0 AND n1 > 0").select(
        "feature", "n0", "n1", "u_statistic", tails.z_test_p_value(z).alias("u_p_value")
    )


def bin_by_quantile(long_df: DataFrame, num_bins: int = QUANTILE_BINS) -> DataFrame:
    """Replace each value with its quantile bin index within the feature.

    Without binning, a continuous feature would appear predictive only because its values are all distinct.
    """
    quantiles = [index / num_bins for index in range(1, num_bins)]
    # Include the minimum as an edge so that the two values of a sparse indicator fall in separate bins.
    edges = F.array_union(
        F.array(F.min("value")), F.percentile_approx("value", quantiles)
    )
    # Safe to broadcast: one row per feature.
    with_edges = long_df.join(
        F.broadcast(long_df.groupBy("feature").agg(edges.alias("edges"))), "feature"
    )
    return with_edges.withColumn(
        "value", F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    ).drop("edges")


def build_contingency_table(
    long_df: DataFrame, label: str, missing_category: str | None = None
) -> DataFrame:
    """Count the rows of each class per feature and ``category``, and attach the feature's totals.

    Nulls are assigned to ``missing_category``, but do not count toward ``unique_values``.
    """
    category = F.coalesce("value", F.lit(missing_category)).alias("category")
    counts = checkpointed(
        count_by_class(
            long_df, label, ["feature", category], F.count("value").alias("filled")
        )
    )
    totals = counts.groupBy("feature").agg(
        F.sum("positives").alias("positives_total"),
        F.sum("negatives").alias("negatives_total"),
        F.count("*").alias("categories"),
        F.count_if(F.col("filled") > 0).alias("unique_values"),
    )
    # Safe to broadcast: one row per feature.
    return _with_row_counts(
        counts.join(F.broadcast(totals.filter("unique_values > 1")), "feature")
    )


def build_crosstab(contingency: DataFrame) -> DataFrame:
    """Return each category's count and proportion within each class, given a contingency table."""
    return contingency.selectExpr(
        "feature",
        "category",
        "negatives AS count_no_readmit",
        "positives AS count_readmit",
        "try_divide(negatives, negatives_total) AS share_no_readmit",
        "try_divide(positives, positives_total) AS share_readmit",
    )


def chi_square_tests(
    contingency: DataFrame, continuity_correction: bool = True
) -> DataFrame:
    """Run Pearson's independence test on a contingency table, with optional Yates' correction for 2 x 2 tables."""
    dof = F.expr(
        "int(if(positives_total > 0 AND negatives_total > 0, categories - 1, 0))"
    )
    # Both cells of a category have the same absolute residual, |observed - expected|.
    residual = F.expr("abs(positives - size * positives_total / size_total)")
    if continuity_correction:
        residual = F.when(dof == 1, F.greatest(residual - 0.5, F.lit(0.0))).otherwise(
            residual
        )
    variance = F.expr(
        "size * (positives_total / size_total) * (negatives_total / size_total)"
    )
    stats = contingency.groupBy(
        "feature", "unique_values", "size_total", dof.alias("dof")
    ).agg(
        F.zeroifnull(F.sum(F.try_divide(residual * residual, variance))).alias(
            "chi2_statistic"
        )
    )
    return stats.select(
        "feature",
        "unique_values",
        "chi2_statistic",
        tails.chi_square_tail(F.col("chi2_statistic"), F.col("dof")).alias(
            "chi2_p_value"
        ),
        F.expr("if(dof > 0, sqrt(chi2_statistic / size_total), NULL)").alias(
            "cramers_v"
        ),
        "dof",
    )


def mutual_information(contingency: DataFrame) -> DataFrame:
    """Compute the mutual information, in nats, between each feature and the label from a contingency table."""
    mi_term = sum(
        F.expr(
            f"if({column} = 0, 0, {column} / size_total * ln({column} / size / ({column}_total / size_total)))"
        )
        for column in ("positives", "negatives")
    )
    return contingency.groupBy("feature").agg(
        F.greatest(F.sum(mi_term), F.lit(0.0)).alias("mi_score")
    )


def select_most_significant(
    numeric_tests: DataFrame,
    categorical_tests: DataFrame,
    top_k_by_type: Mapping[str, int] = TOP_K_BY_FEATURE_TYPE,
) -> DataFrame:
    """Select the top k significant features of each type from the ``t_tests`` and ``chi_square_tests`` results."""
    candidates = numeric_tests.selectExpr(
        "'numeric' AS kind",
        "feature",
        "abs(t_statistic) AS statistic",
        "t_p_value AS p_value",
    ).union(
        categorical_tests.selectExpr(
            "'categorical'", "feature", "chi2_statistic", "chi2_p_value"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("kind").orderBy("p_value", F.desc("statistic"), "feature")
    )
    max_rank = F.coalesce(
        *[
            F.when(F.col("kind") == feature_type, k)
            for feature_type, k in top_k_by_type.items()
        ]
    )
    significant = candidates.filter(F.col("p_value") < SIGNIFICANCE_LEVEL)
    ranked = significant.select(
        "kind", rank.alias("rank"), "feature", "statistic", "p_value"
    )
    return ranked.filter(F.col("rank") <= max_rank)


def rank_features(
    long_df: DataFrame,
    indicators: DataFrame,
    label: str,
    top_k: int,
    binned: bool = False,
) -> DataFrame:
    """Score and ``rank`` the features by each selection ``method``, flagging the ``top_k`` as ``selected``.

    Mutual information and chi-square treat each distinct value, or each quantile bin if ``binned``, as a category.
    One-hot ``indicators`` are passed in sparse form: the class counts of the rows where each is 1, along with
    the class totals.
    """
    indicators = checkpointed(
        indicators.filter("positives + negatives < positives_total + negatives_total")
    )
    numeric_contingency = build_contingency_table(
        bin_by_quantile(long_df) if binned else long_df, label
    )
    contingency = numeric_contingency.unionByName(
        _build_indicator_contingency(indicators), allowMissingColumns=True
    )
    f_scores = (
        anova(long_df, label)
        .select("feature", "f_score")
        .union(_compute_indicator_f_scores(indicators))
    )
    scores = union_all(
        results.select(
            F.lit(method).alias("method"), "feature", F.col(score_column).alias("score")
        )
        for method, results, score_column in (
            ("mutual_info", mutual_information(contingency), "mi_score"),
            (
                "chi2",
                chi_square_tests(contingency, continuity_correction=False),
                "chi2_statistic",
            ),
            ("f_score", f_scores, "f_score"),
        )
    )
    # Round to nine significant digits so that ties do not depend on floating-point summation order.
    rounded_score = F.format_string("%.8e", "score").try_cast("double")
    rank = F.row_number().over(
        Window.partitionBy("method").orderBy(rounded_score.desc_nulls_last(), "feature")
    )
    return scores.withColumn("rank", rank).withColumn(
        "selected", F.col("rank") <= top_k
    )


def get_selected_features(ranking: DataFrame, method: str) -> list[str]:
    """Return the names of the features that ``rank_features`` selected for ``method``."""
    return [
        row.feature
        for row in ranking.filter(
            F.col("selected") & (F.col("method") == method)
        ).collect()
    ]


def _build_indicator_contingency(indicators: DataFrame) -> DataFrame:
    """Expand each indicator into two rows like those of ``build_contingency_table``, for its values 1 and 0."""
    stack_sql = "stack(2, positives, negatives, positives_total - positives, negatives_total - negatives)"
    counts = indicators.selectExpr(
        "feature",
        "positives_total",
        "negatives_total",
        f"{stack_sql} AS (positives, negatives)",
    )
    return _with_row_counts(
        counts.selectExpr("*", "2L AS categories", "2L AS unique_values")
    )


def _compute_indicator_f_scores(indicators: DataFrame) -> DataFrame:
    n1, n0 = (
        F.col(f"{name}_total").cast("double") for name in ("positives", "negatives")
    )
    mean1 = F.try_divide("positives", n1)
    mean0 = F.try_divide("negatives", n0)
    ss_between = n1 * n0 / (n1 + n0) * (mean1 - mean0) ** 2
    ss_within = F.col("positives") * (1 - mean1) + F.col("negatives") * (1 - mean0)
    return indicators.select(
        "feature", F.try_divide(ss_between * (n1 + n0 - 2), ss_within).alias("f_score")
    )


def _with_row_counts(contingency: DataFrame) -> DataFrame:
    return contingency.selectExpr(
        "*",
        "double(positives + negatives) AS size",
        "double(positives_total + negatives_total) AS size_total",
    )


def _compute_class_moments(long_df: DataFrame, label: str) -> DataFrame:
    """Compute each class's count, mean and sample variance, and the pooled ``t``, per non-constant feature."""
    aggregations = [
        F.expr(
            f"{function}(if({label} = {class_label}, value, NULL)) AS {name}{class_label}"
        )
        for class_label in (0, 1)
        for name, function in (
            ("n", "count"),
            ("mean", "avg"),
            ("variance", "var_samp"),
        )
    ]
    moments = (
        long_df.groupBy("feature")
        .agg(*aggregations, F.expr("min(value) < max(value) AS varies"))
        .filter("varies")
    )
    ss_within = F.expr(
        "zeroifnull(variance0) * (n0 - 1) + zeroifnull(variance1) * (n1 - 1)"
    )
    dof = F.expr("n0 + n1 - 2")
    standard_error = F.sqrt(
        F.try_divide(ss_within, dof) * F.expr("try_divide(1, n0) + try_divide(1, n1)")
    )
    return moments.withColumns(
        {"dof": dof, "t": F.try_divide(F.expr("mean0 - mean1"), standard_error)}
    )
