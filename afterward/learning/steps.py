"""Preprocessing steps implemented as MLlib pipeline stages, so a saved model includes its feature encoding."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterward.functions.columns import collection_literal, logistic_probability
from afterward.operators import encoding, encounters, missing
from afterward.operators.metrics import count_by_class
from afterward.sources.tables import create_small_dataframe

PROBABILITY_COLUMN = "class_probabilities"
# Up to this many indicators, a dense vector is about as small as a sparse one, and much faster to build and read.
MAX_DENSE_INDICATORS = 32


class Step(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base pipeline stage that calls ``apply`` with previously fitted arguments."""

    arguments = Param(
        Params._dummy(),
        "arguments",
        "keyword arguments of the operator, as JSON values",
    )

    def __init__(self, **arguments):
        super().__init__()
        self._set(arguments=arguments)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.apply(dataset, **self.getOrDefault(self.arguments))


class EncounterMeasures(Step):
    """Encodes gender and derives labs per day and the age band."""

    apply = staticmethod(encounters.with_measures)


class FillMissing(Step):
    """Imputes nulls with the fitted ``values``."""

    apply = staticmethod(missing.fill)


class FlagMissing(Step):
    """Adds a 0/1 indicator column ``<name>_missing`` for each of the ``columns``."""

    @staticmethod
    def apply(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.withColumns(
            {f"{name}_missing": F.isnull(name).cast("int") for name in columns}
        )


class Standardize(Step):
    """Standardizes columns using the fitted ``moments``."""

    apply = staticmethod(encoding.standardize)


class MapCodes(Step):
    """Encodes categorical values using the fitted ``codes``."""

    apply = staticmethod(encoding.map_codes)


class Products(Step):
    """Adds an interaction (product) column for each of the ``terms``."""

    apply = staticmethod(encoding.with_products)


class Assemble(Step):
    """Assembles ``numbers`` into ``inputs``, one-hot ``indicators`` into ``levels``, and both into ``features``.

    ``levels`` has one entry per categorical column: the feature index of its active indicator, or -1. This keeps
    row size independent of cardinality. Null or non-finite values and missing numeric columns are treated as 0,
    and an unseen category sets no indicator.
    """

    @staticmethod
    def apply(
        rows: DataFrame, numbers: Sequence[str], indicators: Sequence[Sequence[str]]
    ) -> DataFrame:
        existing_cols = set(rows.columns)
        finite_or_zero = "if(abs(double(`{0}`)) < double('inf'), double(`{0}`), 0D)"
        values = [
            F.expr(finite_or_zero.format(name) if name in existing_cols else "0D")
            for name in numbers
        ]
        index_maps = defaultdict(dict)
        for index, (column, level) in enumerate(indicators, len(numbers)):
            index_maps[f"_level_{column}"][level] = index
        levels_df = rows.withColumns(
            {name: F.col(name.removeprefix("_level_")) for name in index_maps}
        )
        arrays = {
            "inputs": F.array(*values).cast("array<double>"),
            "levels": F.array(*index_maps).cast("array<int>"),
        }
        assembled_df = (
            encoding.map_codes(levels_df, index_maps, -1)
            .withColumns(arrays)
            .drop(*index_maps)
        )
        return assembled_df.withColumn(
            "features", feature_vector(len(numbers), len(numbers) + len(indicators))
        )


class LogisticScore(Step):
    """Adds MLlib-style class probabilities from a logistic regression model with fitted ``weights``."""

    @property
    def weights(self) -> list[float]:
        """The feature coefficients, followed by the intercept."""
        return self.getOrDefault(self.arguments)["weights"]

    @staticmethod
    def apply(
        rows: DataFrame, weights: Sequence[float], shape: Sequence[int]
    ) -> DataFrame:
        return (
            rows.withColumn("_weights", collection_literal(weights, "array<double>"))
            .withColumn("_positive", logistic_probability("_weights", *shape))
            .withColumn(
                PROBABILITY_COLUMN,
                array_to_vector(F.expr("array(1 - _positive, _positive)")),
            )
            .drop("_weights", "_positive")
        )


@dataclass(frozen=True)
class Design:
    """Feature spec: preprocessing ``steps``, numeric columns (``numbers``) and ``(column, level)`` indicators."""

    steps: Sequence[Step]
    numbers: Sequence[str]
    indicators: Sequence[tuple[str, str]] = ()

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [
            *self.numbers,
            *(f"{column}_{level}" for column, level in self.indicators),
        ]

    @property
    def shape(self) -> tuple[int, int]:
        """The lengths of an encoded row's ``inputs`` and ``levels``."""
        return len(self.numbers), len({column for column, _ in self.indicators})

    def keeping(self, feature_names: Sequence[str]) -> "Design":
        """Return a copy of this design restricted to the given features."""
        feature_names = set(feature_names)
        numeric_cols = [name for name in self.numbers if name in feature_names]
        return Design(
            self.steps,
            numeric_cols,
            [pair for pair in self.indicators if "_".join(pair) in feature_names],
        )

    def then(self, *stages: Transformer) -> PipelineModel:
        """Build a pipeline from this design followed by the given fitted stages, such as a classifier."""
        assembler = Assemble(
            numbers=list(self.numbers), indicators=list(self.indicators)
        )
        return PipelineModel([*self.steps, assembler, *stages])

    def encode(self, rows: DataFrame) -> DataFrame:
        """Preprocess the rows and add the ``inputs``, ``levels`` and ``features`` columns."""
        return self.then().transform(rows)

    def long_form(self, rows: DataFrame, label_col: str) -> DataFrame:
        """Encode the rows and unpivot the numeric features to ``(feature, value, label)``."""
        # With a non-outer explode, Spark infers a filter on the whole array, which is very slow to optimize.
        long_df = self.encode(rows).select(
            label_col, F.posexplode_outer("inputs").alias("position", "value")
        )
        return long_df.select(
            F.get(F.lit(list(self.numbers)), "position").alias("feature"),
            "value",
            label_col,
        )

    def indicator_counts(self, rows: DataFrame, label_col: str) -> DataFrame:
        """Count ``positives`` and ``negatives`` for each observed indicator, along with the overall class totals."""
        positives, negatives = count_by_class(rows, label_col, []).first()
        levels_df = self.encode(rows).select(
            label_col, F.explode_outer("levels").alias("position")
        )
        names_df = create_small_dataframe(
            rows.sparkSession, enumerate(self.names), "position int, feature string"
        )
        counts_df = (
            count_by_class(levels_df, label_col, ["position"])
            .join(names_df, "position")
            .drop("position")
        )
        return counts_df.selectExpr(
            "*", f"{positives}L AS positives_total", f"{negatives}L AS negatives_total"
        )


def feature_vector(num_numeric: int, num_features: int) -> Column:
    """Combine ``inputs`` and ``levels`` into an MLlib vector, which is sparse if there are many indicators."""
    if num_numeric == num_features:
        return array_to_vector(F.col("inputs"))
    if num_features - num_numeric <= MAX_DENSE_INDICATORS:
        indicators = [
            F.array_contains("levels", index).cast("double")
            for index in range(num_numeric, num_features)
        ]
        return array_to_vector(F.concat("inputs", F.array(*indicators)))
    active_indices = F.array_remove("levels", -1)
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_features).alias("size"),
        F.concat(
            collection_literal(list(range(num_numeric)), "array<int>"), active_indices
        ).alias("indices"),
        F.concat("inputs", F.array_repeat(F.lit(1.0), F.size(active_indices))).alias(
            "values"
        ),
    )
    # A JSON round trip is the only way to build a sparse vector from expressions without leaving the JVM.
    return F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and positive-class ``probability`` of each row. Supports streaming DataFrames."""
    return model.transform(rows).select(
        *keep, vector_to_array(F.col(PROBABILITY_COLUMN))[1].alias("probability")
    )
