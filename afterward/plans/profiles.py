"""Column profiling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.operators import cohort, encounters, metrics, profiling
from afterward.operators.feature_table import (
    METADATA_COLUMNS,
    SOURCE_TABLES,
    build_training_table,
)
from afterward.operators.missing import split_columns_by_type
from afterward.operators.quantiles import QUARTILES
from afterward.operators.splits import TRAIN
from afterward.plans.features import build_training_dataset
from afterward.plans.preparation import analysis_cohort
from afterward.sources.scratch import checkpointed
from afterward.sources.store import Outputs
from afterward.sources.tables import read_table, read_tables


def explore_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the encounters table, returning each column's type, non-null count and summary statistics.

    Writes the label distribution to ``class_balance``.
    """
    encounters_df = read_table(spark, data_dir, "encounters")
    Outputs(spark, output_dir).store(
        class_balance=metrics.class_balance(encounters_df, encounters.LABEL)
    )
    return profiling.profile_columns(encounters_df, encounters_df.columns).select(
        F.col("feature").alias("column_name"),
        profiling.kind().alias("kind"),
        "row_count",
        (F.col("row_count") - F.col("missing_count")).alias("non_null_count"),
        *("mean", "std", "min", *QUARTILES, "max"),
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature as it is passed to the model, using only the training split."""
    train_df = build_training_table(
        read_tables(spark, data_dir, SOURCE_TABLES), only=TRAIN
    )
    return profiling.build_feature_profile(train_df.drop(*METADATA_COLUMNS))


def feature_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric features across all splits using sketches, for cardinalities too high to count exactly."""
    features_df = build_training_dataset(spark, data_dir).drop(*METADATA_COLUMNS)
    numeric_cols, _ = split_columns_by_type(features_df, features_df.columns)
    return profiling.approximate_profile(features_df, numeric_cols).withColumnRenamed(
        "feature", "feature_name"
    )


def lab_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lab test in a single scan, with exact row counts and approximate stay counts and quartiles."""
    return profiling.approximate_lab_profile(read_table(spark, data_dir, "lab_results"))


def column_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag frequently missing and constant features, and write the cohort without the constant ones."""
    cohort_df = analysis_cohort(spark, data_dir)
    screening_df = checkpointed(cohort.screen_features(cohort_df))
    constant_cols = [row.feature for row in screening_df.filter("dropped").collect()]
    Outputs(spark, output_dir).store(screened_cohort=cohort_df.drop(*constant_cols))
    return screening_df.orderBy(F.desc("missing_count"))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature by class."""
    cohort_df = analysis_cohort(spark, data_dir)
    numeric_cols, _ = cohort.get_cohort_features(cohort_df)
    return profiling.compute_box_plot_stats(
        cohort_df, numeric_cols, cohort.COHORT_LABEL
    )
