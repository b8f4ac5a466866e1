"""Training for the three model families. Each fit function returns a pipeline stage that adds class probabilities."""

from collections.abc import Collection, Iterator

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.draws import DEFAULT_SEED
from afterward.learning import boosting
from afterward.learning.logistic import ModelVariant, fit_variants
from afterward.learning.steps import PROBABILITY_COLUMN, LogisticScore
from afterward.learning.training_set import TrainingSet
from afterward.sources.scratch import checkpointed

OUTPUT_COLUMNS = {
    "probabilityCol": PROBABILITY_COLUMN,
    "rawPredictionCol": "raw_scores",
    "predictionCol": "likeliest_class",
}

# Default maximum depth for forests, since the size of fully grown trees would scale with the data.
FOREST_DEPTH = 8
TREES = 100
# Each tree's transform extends the query plan, so checkpoint after this many to truncate the lineage.
TREES_PER_PLAN = 25


def fit_logistic(
    training: TrainingSet, c: float = 1.0, penalty: str = "l2"
) -> LogisticScore:
    """Fit a logistic regression model using the objective defined by ``ModelVariant``."""
    (weights,) = fit_variants(training, [ModelVariant(c, penalty)])
    return LogisticScore(weights=weights.tolist(), shape=training.shape)


def fit_random_forest(
    training: TrainingSet,
    trees: int = TREES,
    max_depth: int = FOREST_DEPTH,
    min_leaf_rows: int = 1,
    min_split_rows: int = 2,
    seed: int = DEFAULT_SEED,
) -> RandomForestClassificationModel:
    """Fit a random forest with Gini impurity, bootstrap sampling and sqrt feature subsampling at each split."""
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=get_min_leaf_size(min_leaf_rows, min_split_rows),
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
        **OUTPUT_COLUMNS,
    )
    forest = estimator.fit(training.vectors)
    # Drop the training summary: it references the session, which is not serializable once it has observed metrics.
    forest._java_obj.setSummary(
        getattr(training.rows.sparkSession._jvm, "scala.Option").empty()
    )
    return forest


def get_min_leaf_size(min_leaf_rows: int = 1, min_split_rows: int = 2) -> int:
    """Return the minimum leaf size, raised to at least half of ``min_split_rows`` because MLlib only limits leaves."""
    return max(min_leaf_rows, (min_split_rows + 1) // 2)


def fit_boosted_trees(
    training: TrainingSet,
    trees: int = TREES,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    row_share: float = 1.0,
    column_share: float = 1.0,
    min_leaf_rows: int = 1,
    seed: int = DEFAULT_SEED,
) -> GBTClassificationModel:
    """Fit gradient-boosted trees with log loss and balanced class weights.

    On small datasets, setting ``min_leaf_rows`` to a few dozen prevents overfitting to individual rows.
    Large datasets use ``boosting`` where the parameters allow, which grows the same trees with less work per row.
    """
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        stepSize=learning_rate,
        subsamplingRate=row_share,
        featureSubsetStrategy="all" if column_share == 1 else str(column_share),
        weightCol="weight",
        seed=seed,
    )
    output_params = {
        estimator.getParam(name): column for name, column in OUTPUT_COLUMNS.items()
    }
    if (
        training.size >= boosting.MIN_ROWS
        and max_depth in boosting.DEPTHS
        and row_share == column_share == 1
    ):
        return boosting.fit(estimator.copy(output_params), training)
    class_weight = F.when(
        F.col("label") == 1, training.negatives / training.positives
    ).otherwise(1.0)
    return estimator.fit(
        training.vectors.withColumn("weight", class_weight), output_params
    )


MODEL_FAMILIES = {
    "logistic": fit_logistic,
    "random_forest": fit_random_forest,
    "boosted_trees": fit_boosted_trees,
}


def staged_scores(
    ensemble: RandomForestClassificationModel | GBTClassificationModel,
    rows: DataFrame,
    tree_counts: Collection[int],
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each tree count n, in ascending order, with the rows' ``label`` and ``score`` from the first n trees.

    The score is the weighted sum of tree predictions, which ranks rows like the truncated ensemble's probability.
    """
    is_forest = isinstance(ensemble, RandomForestClassificationModel)
    prediction = (
        vector_to_array(PROBABILITY_COLUMN)[1]
        if is_forest
        else F.col(OUTPUT_COLUMNS["predictionCol"])
    )
    df = rows.select("label", "features", F.lit(0.0).alias("score"))
    for num_trees, tree, weight in zip(
        range(1, max(tree_counts) + 1), ensemble.trees, ensemble.treeWeights
    ):
        df = tree.transform(df).select(
            "label", "features", (F.col("score") + weight * prediction).alias("score")
        )
        if num_trees % TREES_PER_PLAN == 0:
            df = checkpointed(df)
        if num_trees in tree_counts:
            yield num_trees, df.drop("features")


def importances(model: Transformer) -> np.ndarray:
    """Return normalized feature importances: impurity decrease for trees, absolute coefficients for linear models."""
    if isinstance(model, LogisticScore):
        return normalize_weights(np.abs(model.weights[:-1]))
    return normalize_weights(model.featureImportances.toArray())


def normalize_weights(weights: np.ndarray) -> np.ndarray:
    """Scale the weights to sum to 1, or return uniform weights if all are 0."""
    return (
        weights / weights.sum()
        if weights.any()
        else np.full(len(weights), 1 / len(weights))
    )
