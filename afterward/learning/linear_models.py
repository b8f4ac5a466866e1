"""Linear models stored as a table of weights.

A feature is ``intercept``, the name of a numeric field, or ``<text field>_<value>``. Weights have six decimal
places and numeric fields are integers, so margins are summed exactly in fixed-point units of one millionth.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import flag, collection_literal, sigmoid, sum_all
from afterward.operators.joins import lookup
from afterward.sources.schemas import NUMERIC_FIELDS, TEXT_FIELDS

MILLION = 1_000_000
# Up to this many weights, all models are inlined in the query plan. Larger weight tables are joined.
MAX_INLINE_WEIGHTS = 2_000


@dataclass(frozen=True)
class LinearModel:
    """Weights by feature, in millionths of log-odds."""

    weights: Mapping[str, int]

    def score(
        self,
        numeric: Sequence[str] = NUMERIC_FIELDS,
        categorical: Sequence[str] = TEXT_FIELDS,
    ) -> Column:
        """Return the exact margin, in millionths, over the given 32-bit integer and categorical fields.

        Nulls, unseen levels and features absent from the record contribute zero.
        """
        terms = [F.lit(self.weights.get("intercept", 0))]
        terms += [
            F.expr(f"zeroifnull({field}) * {self.weights[field]}L")
            for field in numeric
            if field in self.weights
        ]
        for field, prefix in ((field, f"{field}_") for field in categorical):
            level_weights = {
                name.removeprefix(prefix): weight
                for name, weight in self.weights.items()
                if name.startswith(prefix)
            }
            if level_weights:
                terms.append(
                    F.zeroifnull(
                        F.try_element_at(
                            collection_literal(level_weights, "map<string, bigint>"),
                            field,
                        )
                    )
                )
        fits_64_bits = sum(map(abs, self.weights.values())) < 2**32
        return sum_all(
            [term.cast("bigint" if fits_64_bits else "decimal(20,0)") for term in terms]
        )


def load_models(model_weights: DataFrame) -> dict[str, LinearModel]:
    """Load all models from a weight table, keyed by name."""
    weights_by_model = defaultdict(dict)
    for name, feature, weight in sorted(
        model_weights.select("model_name", "feature", "weight").collect()
    ):
        weights_by_model[name][feature] = int(weight * MILLION)
    return {name: LinearModel(weights) for name, weights in weights_by_model.items()}


def load_model(model_weights: DataFrame, name: str) -> LinearModel:
    """Load the named model from a weight table, raising ``LookupError`` if it is missing."""
    models = load_models(model_weights.filter(F.col("model_name") == name))
    if name not in models:
        raise LookupError(f"there is no saved model named {name!r}")
    return models[name]


def probability(score: Column | str) -> Column:
    """Convert a margin in millionths to a probability."""
    return sigmoid(
        (F.col(score) if isinstance(score, str) else score).cast("double") / MILLION
    )


def score_forms(forms_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``probability``, plus ``prediction`` and ``risk`` indicating a positive margin. Supports streaming."""
    is_high_risk = F.col("_score") > 0
    prediction_cols = {
        "prediction": flag(is_high_risk),
        "risk": F.when(is_high_risk, "High").otherwise("Low"),
    }
    scored_df = forms_df.withColumn("_score", model.score())
    return scored_df.withColumns(
        {"probability": probability("_score"), **prediction_cols}
    ).drop("_score")


def score_with_models(
    rows: DataFrame, models: Mapping[str, LinearModel], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``model_name``, ``score`` and ``probability`` per row and model, in one scan."""
    scores = [
        F.struct(F.lit(name).alias("model_name"), model.score().alias("score"))
        for name, model in models.items()
    ]
    score_array = (
        F.array(*scores)
        if scores
        else F.array().cast("array<struct<model_name: string, score: bigint>>")
    )
    return rows.select(*keep, F.inline(score_array)).withColumn(
        "probability", probability("score")
    )


def score_by_join(
    rows: DataFrame, model_weights: DataFrame, key: str, keep: Sequence[str]
) -> DataFrame:
    """Score rows like ``score_with_models``, but by joining unpivoted features to a weight table of any size."""
    feature_exprs = [
        "'intercept', 1",
        *(f"'{field}', {field}" for field in NUMERIC_FIELDS),
        *(f"'{field}_' || {field}, 1" for field in TEXT_FIELDS),
    ]
    features_df = rows.selectExpr(
        key,
        *keep,
        f"stack({len(feature_exprs)}, {', '.join(feature_exprs)}) AS (feature, value)",
    )
    # Add a zero intercept to each model so that the inner join keeps every (row, model) pair.
    zero_intercepts_df = model_weights.selectExpr(
        "model_name", "'intercept'", "0L"
    ).distinct()
    weights_df = model_weights.selectExpr(
        "model_name", "feature", f"bigint(weight * {MILLION}) AS weight"
    ).union(zero_intercepts_df)
    margin = F.sum((F.col("weight") * F.col("value")).cast("decimal(20,0)")).cast(
        "decimal(20,0)"
    )
    margins_df = (
        lookup(features_df, weights_df, "feature", "inner")
        .groupBy(key, *keep, "model_name")
        .agg(margin.alias("score"))
    )
    return margins_df.drop(key).withColumn("probability", probability("score"))
