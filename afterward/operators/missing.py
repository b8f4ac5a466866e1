"""Missing value policies: drop the row, impute the value, or flag it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from afterward.operators.quantiles import medians

UNKNOWN = "Unknown"


def split_columns_by_type(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the numeric columns and the string columns among ``columns``."""
    types = {field.name: field.dataType for field in rows.schema}
    numeric_cols = [name for name in columns if isinstance(types[name], NumericType)]
    return numeric_cols, [
        name for name in columns if isinstance(types[name], StringType)
    ]


def stand_ins(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | str | None]:
    """Return imputation values: the exact median for numeric columns (None if all null), 'Unknown' for strings."""
    numeric_cols, string_cols = split_columns_by_type(rows, columns)
    return {
        **dict.fromkeys(numeric_cols),
        **medians(rows, numeric_cols),
        **dict.fromkeys(string_cols, UNKNOWN),
    }


def fill(rows: DataFrame, values: Mapping[str, float | str | None]) -> DataFrame:
    """Replace nulls with the given values. Numeric columns are cast to double, since a median may be fractional."""
    numeric_cols, _ = split_columns_by_type(rows, list(values))
    cast_df = rows.withColumns(
        {name: F.col(name).cast("double") for name in numeric_cols}
    )
    fill_values = {name: value for name, value in values.items() if value is not None}
    return cast_df.fillna(fill_values) if fill_values else cast_df


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.dropna(subset=list(columns))


def impute(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the imputation values that ``stand_ins`` computes from the same rows."""
    return fill(rows, stand_ins(rows, columns))


def flag_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``missing_fields``, the comma-separated names of the row's null columns."""
    return rows.withColumn(
        "missing_fields",
        F.concat_ws(",", *[F.when(F.isnull(name), name) for name in columns]),
    )


POLICIES = {"drop": drop_incomplete, "impute": impute, "flag": flag_incomplete}
