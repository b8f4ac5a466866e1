"""Shared test helpers for building inputs and comparing results with SQL or NumPy reference implementations."""

import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterward.plans.sql import render_statement
from afterward.sources.schemas import SCHEMAS, to_ddl


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table_name])))
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_input_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / ".arriving"
    pq.write_table(table, temp_path)
    temp_path.rename(target_path)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def run_named_query(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(data_dir, render_statement(query_name))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame as a pandas DataFrame."""
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [
            str(value) for name, value in row.items() if name not in float_cols
        ]
        return (
            exact_values,
            [str(row[name] is None) for name in row],
            [f"{row[name] or 0:.6e}" for name in sorted(float_cols)],
        )

    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=sort_key),
        sorted(expected.to_pylist(), key=sort_key),
    ):
        if actual_row != expected_row:
            non_null_cols = [
                name for name in float_cols if expected_row[name] is not None
            ]
            approx_values = {
                name: pytest.approx(
                    expected_row[name], rel=1e-9, abs=1e-11, nan_ok=True
                )
                for name in non_null_cols
            }
            assert actual_row == expected_row | approx_values


def pairwise_auc(labels: Iterable, scores: Iterable) -> float:
    """Compute ROC AUC by comparing every (positive, negative) pair. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def predict_probabilities(features, weights):
    """Return the logistic regression probability for each row."""
    return 1 / (1 + np.exp(-(features @ weights.drop("intercept") + weights.intercept)))


def fit_reference_logistic(features, labels, c=1.0):
    """Fit L2-regularised logistic regression locally with Newton's method and return the coefficients."""
    design_matrix = features.assign(intercept=1.0)
    ridge = np.diag((design_matrix.columns != "intercept") / c)
    weights = np.zeros(design_matrix.shape[1])
    x = design_matrix.to_numpy()
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + ridge,
            x.T @ (p - labels.to_numpy()) + ridge @ weights,
        )
    return pd.Series(weights, design_matrix.columns)


def objective(features, labels, weights):
    """Return the total log loss plus the L2 penalty."""
    margins = features @ weights.drop("intercept") + weights.intercept
    return (
        np.logaddexp(0, np.where(labels == 1, -margins, margins)).sum()
        + (weights.drop("intercept") ** 2).sum() / 2
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
