"""Column expressions that keep null handling consistent across reports and features."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_flag(condition: Column) -> Column:
    """Aggregate to 1 if the condition is true for any row in the group, otherwise 0."""
    return F.max(flag(condition))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(column, F.lit(None))


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(
        F.abs(column) < math.inf, F.col(column) if isinstance(column, str) else column
    )


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map as a single constant; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(count_col: str, total_col: str) -> Column:
    """Return a count as a percentage of a total, rounded half up to two decimals, or null if the total is 0.

    Uses integer arithmetic because doubles cannot reliably distinguish exact rounding ties from nearby values.
    """
    divisor = F.nullifzero(F.col(total_col) * 2)
    return (
        F.call_function("div", F.col(count_col) * 20_000 + F.col(total_col), divisor)
        / 100
    )


def sum_all(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced expression tree, which stays shallow enough for Spark's analyzer."""
    middle = len(terms) // 2
    return sum_all(terms[:middle]) + sum_all(terms[middle:]) if middle else terms[0]


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logistic_probability(
    weights_col: str, num_numeric: int, num_categorical: int
) -> Column:
    """Compute the predicted probability from a row's ``inputs`` and ``levels``. The last weight is the intercept."""
    numeric_terms = [
        F.expr(f"get(inputs, {i}) * get({weights_col}, {i})")
        for i in range(num_numeric)
    ]
    categorical_terms = [
        F.expr(f"zeroifnull(get({weights_col}, get(levels, {i})))")
        for i in range(num_categorical)
    ]
    return sigmoid(
        sum_all([*numeric_terms, *categorical_terms, F.element_at(weights_col, -1)])
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
