"""Jobs for feature significance testing, ranking and selection."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.learning import classifiers, selection
from afterward.learning.classifiers import FOREST_DEPTH
from afterward.learning.designs import build_extended_design
from afterward.learning.steps import Design
from afterward.learning.study import FeatureStudy, summarize_features
from afterward.learning.training_set import TrainingSet
from afterward.operators import (
    cohort,
    encoding,
    encounters,
    feature_table,
    metrics,
    significance,
)
from afterward.operators.labels import STAY_LABEL
from afterward.operators.missing import split_columns_by_type
from afterward.operators.splits import TRAIN
from afterward.plans.features import build_training_dataset
from afterward.plans.loading import load_study_data
from afterward.plans.preparation import analysis_cohort
from afterward.session import run_concurrently
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.store import Outputs
from afterward.sources.tables import read_table


def analyze_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Evaluate every study feature using statistical tests, tree importances and model-based selection.

    Each method has limitations, so the result compares their key metrics side by side. Also writes each method's
    full results. See ``load_study_data`` for the data source.
    """
    study = FeatureStudy(load_study_data(spark, data_dir))
    scaled_inputs, _ = run_concurrently(
        spark, [lambda: study.scaled_inputs, lambda: study.imputed]
    )
    analyses = {
        "importances": lambda: _compare_tree_importances(spark, study, max_depth),
        "elimination": lambda: selection.recursive_feature_elimination(scaled_inputs),
        "l1_path": lambda: selection.l1_path(scaled_inputs),
        "screen": lambda: cohort.screen_features(study.cohort),
        "t_tests": study.t_tests,
        "chi_square_tests": study.chi_square_tests,
        "anova": study.anova,
        "mutual_information": study.mutual_information,
    }
    stored_outputs = Outputs(spark, output_dir).store(
        **analyses,
        rank_sum_tests=study.rank_sum_tests,
        class_balance=metrics.class_balance(study.cohort, cohort.COHORT_LABEL),
    )
    return summarize_features(**{name: stored_outputs[name] for name in analyses})


def numeric_feature_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a t-test and effect size for each numeric feature, comparing readmitted and other visits."""
    return _load_feature_study(spark, data_dir).t_tests()


def rank_sum_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature between classes with a rank-sum test, which is robust to long tails."""
    return _load_feature_study(spark, data_dir).rank_sum_tests()


def category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical feature against the readmission label."""
    return significance.build_crosstab(
        _load_feature_study(spark, data_dir).category_counts()
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chi-square test and strength of association between each categorical feature and readmission."""
    return _load_feature_study(spark, data_dir).chi_square_tests()


def significant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most significant numeric and categorical features for further analysis."""
    study = _load_feature_study(spark, data_dir)
    return significance.select_most_significant(
        study.t_tests(), study.chi_square_tests()
    )


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by ANOVA F-score, the ratio of between-class to within-class variance."""
    return _load_feature_study(spark, data_dir).anova().orderBy(F.desc("f_score"))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by mutual information with the label, which also captures nonlinear relationships."""
    return (
        _load_feature_study(spark, data_dir)
        .mutual_information()
        .orderBy(F.desc("mi_score"))
    )


def select_k_best(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 20,
    method: str = "mutual_info",
) -> DataFrame:
    """Score encounter features with three univariate methods and flag the top ``count`` for each method.

    Writes the encounters with only the features selected by ``method``.
    """
    if method not in significance.SELECTION_METHODS:
        raise ValueError(
            f"the method must be one of {significance.SELECTION_METHODS}, not {method!r}"
        )
    outputs = Outputs(spark, output_dir)
    encounters_df = read_table(spark, data_dir, "encounters")
    design = build_extended_design(encounters_df)
    complete_df = encounters.filter_complete_measures(encounters_df)
    feature_values = design.long_form(complete_df, encounters.LABEL)
    indicator_counts = design.indicator_counts(complete_df, encounters.LABEL)
    scores_df = significance.rank_features(
        feature_values, indicator_counts, encounters.LABEL, count
    )
    ranking_df = outputs.table("feature_scores").replace(scores_df)

    selected_design = design.keeping(
        significance.get_selected_features(ranking_df, method)
    )
    feature_names = F.lit(selected_design.names).cast("array<string>")
    feature_map = F.map_from_arrays(
        feature_names, vector_to_array(F.col("features"))
    ).alias("features")
    outputs.store(
        selected_rows=selected_design.encode(complete_df).select(
            encounters.KEY, feature_map, encounters.LABEL
        )
    )
    return ranking_df


def forest_importance(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Rank cohort features by random forest importance, which accounts for interactions."""
    study = _load_feature_study(spark, data_dir)
    return selection.build_importance_table(
        spark, study.features, study.forest_importances(max_depth)
    )


def extra_trees_importance(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Rank cohort features by extra-trees importance.

    Random splits are less biased towards high-cardinality features than a random forest's optimal splits.
    """
    study = _load_feature_study(spark, data_dir)
    return selection.build_importance_table(
        spark, study.features, study.extra_trees_importances(max_depth)
    )


def importance_comparison(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Compare random forest and extra-trees feature importances to assess their reliability."""
    return _compare_tree_importances(
        spark, _load_feature_study(spark, data_dir), max_depth
    )


def feature_group_importance(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Sum random forest importances by feature group to show which hospital data is worth collecting."""
    train_df = materialize_as_parquet(
        build_training_dataset(spark, data_dir).filter(TRAIN)
    )
    feature_cols = [
        name
        for name in train_df.columns
        if name not in (*feature_table.METADATA_COLUMNS, *feature_table.TARGET_COLUMNS)
    ]
    _, categorical_cols = split_columns_by_type(train_df, feature_cols)
    encoded_df = encoding.apply_codes(
        train_df, categorical_cols, encoding.fit_label_codes(train_df, categorical_cols)
    )
    training_set = TrainingSet.of(encoded_df, Design([], feature_cols), STAY_LABEL)
    forest = classifiers.fit_random_forest(training_set, max_depth=max_depth)
    return (
        selection.build_importance_table(
            spark, feature_cols, classifiers.importances(forest)
        )
        .groupBy(feature_table.feature_group(F.col("feature")).alias("feature_group"))
        .agg(
            F.count("*").cast("int").alias("feature_count"),
            F.sum("importance").alias("importance"),
        )
    )


def recursive_elimination(
    spark: SparkSession, data_dir: str, keep: int = selection.FEATURES_TO_KEEP
) -> DataFrame:
    """Select ``keep`` cohort features by recursive feature elimination with a logistic model."""
    return selection.recursive_feature_elimination(
        _load_feature_study(spark, data_dir).scaled_inputs, keep
    )


def l1_selection_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order in which cohort features enter a logistic model along the L1 regularization path."""
    return selection.l1_path(_load_feature_study(spark, data_dir).scaled_inputs)


def _load_feature_study(spark: SparkSession, data_dir: str) -> FeatureStudy:
    return FeatureStudy(analysis_cohort(spark, data_dir))


def _compare_tree_importances(
    spark: SparkSession, study: FeatureStudy, max_depth: int
) -> DataFrame:
    feature_names = study.inputs.names
    fit_tasks = [
        lambda: study.forest_importances(max_depth),
        lambda: study.extra_trees_importances(max_depth),
    ]
    forest_importances, extra_trees_importances = run_concurrently(spark, fit_tasks)
    return selection.compare_importances(
        spark, feature_names, forest_importances, extra_trees_importances
    )
