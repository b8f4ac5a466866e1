"""Analysis of which cohort features are associated with readmission."""

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from afterward.learning import classifiers
from afterward.learning.designs import NumericEncoder
from afterward.learning.extra_trees import extra_trees_importances
from afterward.learning.selection import L1_PATH
from afterward.learning.steps import Design, Standardize
from afterward.learning.training_set import TrainingSet
from afterward.operators import encoding, missing, significance
from afterward.operators.cohort import COHORT_LABEL, get_cohort_features
from afterward.operators.profiling import get_non_constant_columns
from afterward.operators.quantiles import long_form
from afterward.session import run_concurrently


class FeatureStudy:
    """Statistical tests and model inputs for a labeled cohort. Shared intermediate results are computed once."""

    def __init__(self, cohort: DataFrame):
        self.cohort = cohort
        self.numeric, self.text = get_cohort_features(cohort)

    def t_tests(self) -> DataFrame:
        """Compute class means, effect size and a t-test for each numeric feature, ignoring nulls."""
        return significance.t_tests(self._numbers(self.cohort), COHORT_LABEL)

    def rank_sum_tests(self) -> DataFrame:
        """Run a rank-sum test for each numeric feature, ignoring nulls."""
        return significance.rank_sum_tests(self._numbers(self.cohort), COHORT_LABEL)

    def category_counts(self) -> DataFrame:
        """Build the contingency table for the categorical features, treating null as its own category."""
        return significance.build_contingency_table(
            self._texts(self.cohort), COHORT_LABEL, significance.MISSING_CATEGORY
        )

    def chi_square_tests(self) -> DataFrame:
        """Run a chi-square test of independence for each categorical feature."""
        return significance.chi_square_tests(self.category_counts())

    def anova(self) -> DataFrame:
        """Compute the ANOVA F-statistic for each numeric feature after imputation."""
        return significance.anova(self._numbers(self.imputed), COHORT_LABEL)

    def mutual_information(self) -> DataFrame:
        """Compute mutual information for each feature after imputation. Fractional columns are binned by quantile."""
        fractional_cols = [
            name
            for name in self.numeric
            if isinstance(self.cohort.schema[name].dataType, FractionalType)
        ]
        long_df = long_form(
            self.imputed,
            [name for name in self.numeric if name not in fractional_cols],
            keep=[COHORT_LABEL],
        )
        if fractional_cols:
            long_df = long_df.unionByName(
                significance.bin_by_quantile(
                    long_form(self.imputed, fractional_cols, keep=[COHORT_LABEL])
                )
            )
        numeric_df = significance.build_contingency_table(long_df, COHORT_LABEL)
        categorical_df = significance.build_contingency_table(
            self._texts(self.cohort), COHORT_LABEL, missing.UNKNOWN
        )
        return significance.mutual_information(
            numeric_df.drop("category").union(categorical_df.drop("category"))
        )

    def forest_importances(self, max_depth: int) -> np.ndarray:
        """Compute impurity-based importances of ``features`` using a random forest."""
        return classifiers.importances(
            classifiers.fit_random_forest(self.inputs, max_depth=max_depth)
        )

    def extra_trees_importances(self, max_depth: int) -> np.ndarray:
        """Compute impurity-based importances of ``features`` using extremely randomized trees."""
        return extra_trees_importances(self.inputs, max_depth=max_depth)

    @cached_property
    def features(self) -> list[str]:
        """The names of the non-constant features."""
        return get_non_constant_columns(self.cohort, self.numeric + self.text)

    @cached_property
    def imputed(self) -> DataFrame:
        """The cohort with missing values imputed: the median for numeric columns, 'Unknown' for categorical ones."""
        return missing.impute(self.cohort, self.numeric + self.text)

    @cached_property
    def coded(self) -> DataFrame:
        """The label and imputed ``features``, with categorical columns encoded as integers."""
        encoder, features = run_concurrently(
            self.cohort.sparkSession,
            [
                lambda: NumericEncoder(self.cohort, self.numeric + self.text),
                lambda: self.features,
            ],
        )
        return encoder.apply(self.cohort).select(*features, COHORT_LABEL)

    @cached_property
    def inputs(self) -> TrainingSet:
        """The unscaled training set built from ``coded``, for tree models."""
        return TrainingSet.of(self.coded, Design([], self.features), COHORT_LABEL)

    @cached_property
    def scaled_inputs(self) -> TrainingSet:
        """The standardized training set built from ``coded``, for regularized linear models."""
        design = Design(
            [Standardize(moments=encoding.compute_moments(self.coded, self.features))],
            self.features,
        )
        return TrainingSet.of(self.coded, design, COHORT_LABEL)

    def _numbers(self, df: DataFrame) -> DataFrame:
        return long_form(df, self.numeric, keep=[COHORT_LABEL])

    def _texts(self, df: DataFrame) -> DataFrame:
        return long_form(df, self.text, "string", keep=[COHORT_LABEL])


def summarize_features(
    screen: DataFrame,
    t_tests: DataFrame,
    chi_square_tests: DataFrame,
    anova: DataFrame,
    mutual_information: DataFrame,
    importances: DataFrame,
    elimination: DataFrame,
    l1_path: DataFrame,
) -> DataFrame:
    """Return one row per non-constant feature with the main metric from each analysis.

    ``l1_selected`` uses the strongest penalty, falling back to the next strongest if no features are selected.
    """
    strongest_c, fallback_c = map(float, L1_PATH[:2])
    has_selected_features = not l1_path.filter(
        (F.col("c") == strongest_c) & F.col("selected")
    ).isEmpty()
    selection_df = l1_path.filter(
        F.col("c") == (strongest_c if has_selected_features else fallback_c)
    )
    metric_dfs = [
        t_tests.selectExpr("feature", "t_p_value AS p_value").union(
            chi_square_tests.select("feature", "chi2_p_value")
        ),
        anova.select("feature", "f_score"),
        mutual_information,
        importances.select("feature", "importance_rf", "importance_et"),
        elimination.selectExpr("feature", "ranking AS rfe_ranking"),
        selection_df.selectExpr("feature", "selected AS l1_selected"),
    ]
    summary_df = screen.filter("NOT dropped").select("feature", "kind")
    for metric_df in metric_dfs:
        summary_df = summary_df.join(metric_df, "feature", "left")
    return summary_df
