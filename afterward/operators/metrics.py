"""Binary classification metrics.

Input rows have a 0/1 label and a ``score`` or ``probability``. Each ``group_cols`` group (such as a
model, fold or split) is evaluated independently. Curves are computed from counts per distinct score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterward.functions.columns import holds, ratio_or_zero
from afterward.operators.ordering import with_range_partition_id, with_running_totals

DECISION_THRESHOLD = 0.5
# Clip probabilities this far from 0 and 1 so that a confident misclassification has a finite loss.
LOG_LOSS_CLIP = 1e-15
CONFUSION_MATRIX_COLUMNS = (
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
)
SUMMARY_METRICS = ("auc", "log_loss", "accuracy", "precision", "recall", "f1")

# Quantile count and accuracy of the per-class sketches for the approximate ROC curve. The error is at
# most 1/(2 * 2000) + 1/10000 for TPR and FPR, and twice that for AUC.
SKETCH_QUANTILES = 2_000
SKETCH_ACCURACY = 10_000


def count_by_class(
    df: DataFrame,
    label_col: str,
    group_cols: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` in each group."""
    return df.groupBy(*group_cols).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
        *extra_aggs,
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return each label's row count, share of rows, and the class weight that balances positives with negatives."""
    counts = (
        df.filter(F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(F.count("*").alias("row_count"))
    )
    row_count = F.col("row_count")
    total_count = counts.select(F.sum(row_count)).scalar()
    negative_count = counts.select(
        F.sum(F.when(F.col(label_col) == 0, row_count).otherwise(0))
    ).scalar()
    weight = F.when(F.col(label_col) == 1, negative_count / row_count).otherwise(1.0)
    return counts.withColumns(
        {"share": row_count / total_count, "class_weight": weight}
    )


def count_by_threshold(
    df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    score_col: str = "score",
) -> DataFrame:
    """Return class counts per distinct score, with running totals in descending score order."""
    counts = count_by_class(
        df, label_col, [*group_cols, F.col(score_col).alias("score")]
    )
    measures = {
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
        "points": F.lit(1),
    }
    return with_running_totals(counts, [F.desc("score")], measures, group_cols)


def auc(
    df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    score_col: str = "score",
) -> DataFrame:
    """Compute the exact ROC AUC: the fraction of concordant (positive, negative) pairs, counting ties as half.

    Pairs are counted within each range partition of the scores, then across partitions from their class totals.
    """
    counts = with_range_partition_id(
        count_by_class(df, label_col, [*group_cols, F.col(score_col).alias("score")]),
        [*group_cols, F.desc("score")],
    )
    partition_counts = _count_concordant_pairs(
        counts, ["_range", *group_cols], F.desc("score"), _tie_correction()
    )
    return _with_auc(
        _count_concordant_pairs(
            partition_counts, group_cols, F.col("_range"), F.col("ordered_pairs")
        )
    )


def compute_low_cardinality_auc(
    counts: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``auc`` and ``extra_aggs`` from per-score ``count_by_class`` output. Assumes few distinct scores."""
    return _with_auc(
        _count_concordant_pairs(
            counts, group_cols, F.desc("score"), _tie_correction(), *extra_aggs
        )
    )


def correct_inverted_auc(auc_df: DataFrame) -> DataFrame:
    """Replace each AUC below 0.5 with ``1 - AUC`` and mark it as ``flipped``, keeping ``original_auc``."""
    original_auc = F.col("original_auc")
    is_inverted = holds(original_auc < 0.5)
    return auc_df.withColumnRenamed("auc", "original_auc").withColumns(
        {
            "flipped": is_inverted,
            "auc": F.when(is_inverted, 1 - original_auc).otherwise(original_auc),
        }
    )


def compute_roc_curve(thresholds: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the ROC curve for each row of ``groups`` from ``count_by_threshold`` output.

    Point 0 is the origin. An intermediate point is dropped if the next point has the same TP and FP increments.
    """
    group_cols = groups.columns
    step = F.struct("positives", "negatives")
    next_steps = thresholds.select(
        *group_cols,
        (F.col("points_so_far") - 1).alias("points_so_far"),
        step.alias("next_step"),
    )
    curve_points = thresholds.join(
        next_steps, [*group_cols, "points_so_far"], "left"
    ).filter((F.col("points_so_far") == 1) | ~step.eqNullSafe(F.col("next_step")))
    origins = groups.join(
        thresholds.filter("points_so_far = 1").drop("score"), group_cols, "left"
    ).withColumns(
        dict.fromkeys(
            ["points_so_far", "positives_so_far", "negatives_so_far"], F.lit(0)
        )
    )
    return curve_points.unionByName(origins, allowMissingColumns=True).selectExpr(
        *group_cols,
        "points_so_far AS point",
        "score AS threshold",
        "positives_so_far AS true_positives",
        "negatives_so_far AS false_positives",
        "try_divide(positives_so_far, positives_total) AS tpr",
        "try_divide(negatives_so_far, negatives_total) AS fpr",
    )


def compute_precision_recall_curve(
    thresholds: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall at each score threshold (inclusive) from ``count_by_threshold`` output."""
    return thresholds.selectExpr(
        *group_cols,
        "points_so_far AS point",
        "score AS threshold",
        "positives_so_far + negatives_so_far AS flagged",
        "positives_so_far AS true_positives",
        "positives_so_far / (positives_so_far + negatives_so_far) AS precision",
        "try_divide(positives_so_far, positives_total) AS recall",
    )


def approximate_roc(df: DataFrame, label_col: str, groups: DataFrame) -> DataFrame:
    """Approximate the ROC curve at 1% FPR intervals, and its AUC, in one scan without sorting the input."""
    group_cols = groups.columns
    quantile_levels = F.expr(
        f"array({', '.join(f'{(index + 0.5) / SKETCH_QUANTILES}D' for index in range(SKETCH_QUANTILES))})"
    )
    sketches = df.groupBy(*group_cols, label_col).agg(
        F.percentile_approx("score", quantile_levels, SKETCH_ACCURACY).alias("scores")
    )
    counts = count_by_class(
        sketches.withColumn("score", F.explode("scores")),
        label_col,
        [*group_cols, "score"],
    )
    segment = F.struct("negatives_so_far", "positives_so_far", "negatives", "positives")
    curves = compute_low_cardinality_auc(
        counts, group_cols, F.sort_array(F.collect_list(segment)).alias("segments")
    )

    target_fp = F.col("fpr_percent") * (SKETCH_QUANTILES / 100)
    crossing = F.col("crossing")
    excess_fraction = (crossing.negatives_so_far - target_fp) / crossing.negatives
    tpr = F.coalesce(
        (crossing.positives_so_far - excess_fraction * crossing.positives)
        / SKETCH_QUANTILES,
        F.lit(1.0),
    )
    return (
        groups.join(curves, group_cols, "left")
        .withColumn("fpr_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumn(
            "crossing",
            F.get(
                F.filter("segments", lambda seg: seg.negatives_so_far > target_fp), 0
            ),
        )
        .select(
            *group_cols,
            "fpr_percent",
            F.when(F.isnotnull("auc"), tpr).alias("tpr"),
            "auc",
        )
    )


def compute_confusion_matrix(
    df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix counts, ``accuracy`` and ``log_loss`` for each group."""
    probability = F.col("probability")
    is_positive = F.col(label_col) == 1
    prediction = probability >= DECISION_THRESHOLD
    conditions = [
        ~is_positive & ~prediction,
        ~is_positive & prediction,
        is_positive & ~prediction,
        is_positive & prediction,
    ]
    true_class_prob = F.when(is_positive, probability).otherwise(1 - probability)
    clipped = F.greatest(
        F.lit(LOG_LOSS_CLIP), F.least(true_class_prob, F.lit(1 - LOG_LOSS_CLIP))
    )
    return df.groupBy(*group_cols).agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in zip(CONFUSION_MATRIX_COLUMNS, conditions)
        ],
        F.avg((is_positive == prediction).cast("int")).alias("accuracy"),
        F.avg(-F.log(clipped)).alias("log_loss"),
    )


def build_classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Report per-class and average precision, recall and F1, support and accuracy from ``compute_confusion_matrix``."""
    metric_names = ("precision", "recall", "f1")
    class_metrics = confusion_df.withColumns(
        {"negative": _compute_class_metrics(0), "positive": _compute_class_metrics(1)}
    )
    negative = F.col("negative")
    positive = F.col("positive")
    support = negative.support + positive.support

    def build_row(name: str, values: Sequence[Column], row_support: Column) -> Column:
        metric_cols = [
            value.cast("double").alias(metric)
            for metric, value in zip(metric_names, values)
        ]
        return F.struct(
            F.lit(name).alias("line"), *metric_cols, row_support.alias("support")
        )

    weighted_sums = [
        negative[name] * negative.support + positive[name] * positive.support
        for name in metric_names
    ]
    report_rows = F.array(
        build_row("0", [negative[name] for name in metric_names], negative.support),
        build_row("1", [positive[name] for name in metric_names], positive.support),
        build_row(
            "accuracy", [F.lit(None), F.lit(None), F.zeroifnull("accuracy")], support
        ),
        build_row(
            "macro avg",
            [(negative[name] + positive[name]) / 2 for name in metric_names],
            support,
        ),
        build_row(
            "weighted avg",
            [ratio_or_zero(total, support) for total in weighted_sums],
            support,
        ),
    )
    return class_metrics.select(*group_cols, F.inline(report_rows))


def compute_summary_metrics(
    df: DataFrame, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute AUC, log loss, accuracy, and positive-class precision, recall and F1 for each group."""
    auc_df = auc(df, label_col, group_cols, "probability")
    metrics_df = (
        compute_confusion_matrix(df, label_col, group_cols)
        .withColumn("positive", _compute_class_metrics(1))
        .select("*", "positive.*")
    )
    return metrics_df.join(auc_df, list(group_cols)).select(
        *group_cols, *SUMMARY_METRICS
    )


def compute_calibration_curve(
    df: DataFrame, label_col: str, group_cols: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean prediction and observed positive rate per equal-width ``probability`` bin."""
    bin_index = F.least(
        F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return df.groupBy(*group_cols, bin_index.alias("bin")).agg(
        F.count("*").alias("row_count"),
        F.avg("probability").alias("mean_probability"),
        F.avg(label_col).alias("observed_rate"),
    )


def _count_concordant_pairs(
    buckets: DataFrame,
    group_cols: Sequence[str],
    order: Column,
    within_bucket_pairs: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Sum concordant pairs within and across each group's score buckets. ``order`` must put high scores first."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = buckets.withColumns(
        {
            f"{name}_so_far": F.sum(name).over(running_window)
            for name in ("positives", "negatives")
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(
            within_bucket_pairs
            + F.expr("double(positives_so_far - positives) * negatives")
        ).alias("ordered_pairs"),
        *extra_aggs,
    )


def _tie_correction() -> Column:
    return F.expr("positives / 2 * negatives")


def _with_auc(pair_counts: DataFrame) -> DataFrame:
    concordant_fraction = F.expr(
        "try_divide(ordered_pairs, double(positives) * negatives)"
    )
    return pair_counts.withColumn("auc", concordant_fraction).drop("ordered_pairs")


def _compute_class_metrics(label: int) -> Column:
    """Compute one class's precision, recall, F1 and support from the confusion matrix. Undefined ratios are 0."""
    target_class, other_class = (
        ("positives", "negatives") if label else ("negatives", "positives")
    )
    tp = F.col(f"true_{target_class}")
    fp = F.col(f"false_{target_class}")
    fn = F.col(f"false_{other_class}")
    return F.struct(
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(tp * 2, tp * 2 + fp + fn).alias("f1"),
        (tp + fn).alias("support"),
    )
