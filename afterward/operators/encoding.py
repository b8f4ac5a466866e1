"""Encode and scale columns as model inputs. Fitting is kept separate from transforming new data."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import collection_literal
from afterward.operators.joins import lookup
from afterward.operators.ordering import with_row_number
from afterward.operators.quantiles import long_form
from afterward.sources.tables import collect_if_small, create_small_dataframe

# Maximum number of categories inlined as literals in a query plan. Larger code tables are joined.
MAX_INLINE_CATEGORIES = 200
# Weight of the prior in target encoding, expressed as a number of training rows.
TARGET_SMOOTHING = 20.0


def compute_moments(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    """Compute the mean and population standard deviation of each column."""
    stats = rows.selectExpr(
        *[f"array(avg(`{name}`), stddev_pop(`{name}`))" for name in columns]
    ).first()
    return dict(zip(columns, stats or ()))


def standardize(
    rows: DataFrame, moments: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Convert each column to z-scores. Constant columns become 0; nulls are preserved."""
    scaled = {
        name: (
            (F.col(name) - mean) / stddev if stddev else F.when(F.isnotnull(name), 0.0)
        )
        for name, (mean, stddev) in moments.items()
    }
    return rows.withColumns(scaled)


def categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``(feature, category)`` row per categorical column and distinct non-null value."""
    values_df = long_form(rows, columns, "string").filter("value IS NOT NULL")
    return values_df.withColumnRenamed("value", "category").distinct()


def fit_one_hot_levels(
    rows: DataFrame, columns: Sequence[str], drop_first: bool = True
) -> list[tuple[str, str]]:
    """Return the one-hot ``(column, level)`` pairs in code-point order, dropping each column's first level by default.

    The list is stored with the model, which has one coefficient per pair.
    """
    sorted_categories = sorted(categories(rows, columns).collect())
    return [
        (column, level)
        for column in columns
        for level in [
            category for feature, category in sorted_categories if feature == column
        ][drop_first:]
    ]


def fit_label_codes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a label encoding: ``encoded`` is each category's index within its column, in code-point order."""
    indexed_df = with_row_number(categories(rows, columns), ["category"], ["feature"])
    return indexed_df.select(
        "feature", "category", F.col("position").cast("int").alias("encoded")
    )


def target_codes(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    smoothing: float = TARGET_SMOOTHING,
) -> DataFrame:
    """Fit a target encoding on the 'train' ``split``.

    ``encoded`` is each category's positive rate, smoothed towards the overall training rate.
    """
    is_train = F.col("split") == "train"
    prior = rows.filter(is_train).select(F.avg(label)).scalar()
    counts = (
        long_form(rows, columns, "string", keep=["split", label])
        .groupBy("feature", F.col("value").alias("category"))
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(is_train & (F.col(label) == 1)).alias("train_positives"),
        )
    )
    return counts.withColumns(
        {"prior": prior, "smoothing": F.lit(float(smoothing))}
    ).selectExpr(
        "*",
        "(train_positives + smoothing * prior) / (train_rows + smoothing) AS encoded",
    )


def get_code_mappings(code_table: DataFrame) -> dict[str, dict[str, float]]:
    """Collect a ``fit_label_codes`` or ``target_codes`` table into per-column mappings to save with a model."""
    return _group_codes_by_column(
        code_table.select("feature", "category", "encoded").collect()
    )


def map_codes(
    rows: DataFrame,
    codes: Mapping[str, Mapping[str, float]],
    default: float | None = None,
) -> DataFrame:
    """Encode categories using mappings of any size, with ``default`` for unseen values. Supports streaming."""
    encoded_columns = {}
    for name, mapping in codes.items():
        if len(mapping) <= MAX_INLINE_CATEGORIES:
            encoded_columns[name] = F.try_element_at(
                collection_literal(mapping, "map<string, double>"), name
            )
        else:
            vocabulary = create_small_dataframe(
                rows.sparkSession, mapping.items(), "category string, encoded double"
            )
            rows, encoded_columns[name] = _encode_with_join(
                rows, name, vocabulary
            ), F.col(name)
    return rows.withColumns(
        {
            name: F.coalesce(code, F.lit(default))
            for name, code in encoded_columns.items()
        }
    )


def apply_codes(
    rows: DataFrame, columns: Sequence[str], code_table: DataFrame
) -> DataFrame:
    """Encode categories using a code table of any size. Unseen values become null."""
    entries = collect_if_small(
        code_table.select("feature", "category", "encoded"), MAX_INLINE_CATEGORIES
    )
    if entries is not None:
        codes = _group_codes_by_column(entries)
        encoded_df = map_codes(rows, {name: codes.get(name, {}) for name in columns})
        return encoded_df.withColumns(
            {
                name: F.col(name).cast(code_table.schema["encoded"].dataType)
                for name in columns
            }
        )
    for name in columns:
        rows = _encode_with_join(
            rows, name, code_table.filter(F.col("feature") == name)
        )
    return rows


def get_polynomial_terms(
    columns: Sequence[str], degree: int = 2
) -> list[tuple[str, ...]]:
    """Return all polynomial terms of degree 2 to ``degree``, including powers of a single column."""
    return [
        term
        for size in range(2, degree + 1)
        for term in combinations_with_replacement(columns, size)
    ]


def term_name(term: Iterable[str]) -> str:
    """Return the column name for a polynomial term."""
    return "_x_".join(term)


def with_products(
    rows: DataFrame, terms: Iterable[Sequence[str]], kind: str = "double"
) -> DataFrame:
    """Add one product column per term, casting each factor to the data type ``kind``."""
    return rows.withColumns(
        {
            term_name(term): math.prod(F.col(name).cast(kind) for name in term)
            for term in terms
        }
    )


def _group_codes_by_column(
    entries: Iterable[tuple[str, str, float]],
) -> dict[str, dict[str, float]]:
    codes = defaultdict(dict)
    for feature, category, code in entries:
        codes[feature][category] = code
    return dict(codes)


def _encode_with_join(rows: DataFrame, name: str, vocabulary: DataFrame) -> DataFrame:
    lookup_df = vocabulary.select(F.col("category").alias(name), "encoded")
    return (
        lookup(rows, lookup_df, name).withColumn(name, F.col("encoded")).drop("encoded")
    )
