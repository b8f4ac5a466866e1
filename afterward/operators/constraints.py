"""Validate the hospital tables against their declared constraints, which Parquet cannot enforce."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import nan_to_null
from afterward.operators.joins import union_all
from afterward.session import run_concurrently
from afterward.sources.schemas import (
    HOSPITAL_SCHEMAS,
    STAY_FOREIGN_KEYS,
    Schema,
    get_primary_key,
)
from afterward.sources.tables import Tables

# Nullable columns; all others are required.
OPTIONAL_COLUMNS = {
    "created_date",
    "zip_code",
    "primary_diagnosis",
    "reference_range_low",
    "reference_range_high",
    "abnormal_flag",
    "start_date",
    "end_date",
    "readmission_admission_id",
}

# Allowed values of the categorical columns.
ALLOWED_VALUES = {
    "gender": ("M", "F"),
    "insurance_type": ("Medicare", "Medicaid", "Private", "Uninsured"),
    "admission_type": ("Emergency", "Elective", "Urgent"),
    "discharge_disposition": ("Home", "SNF", "Rehab", "Transfer", "Deceased"),
    "abnormal_flag": ("L", "H", "N"),
    "frequency": ("Daily", "BID", "TID", "QID", "PRN"),
}

# Inclusive bounds of the numeric columns.
ALLOWED_RANGES = {
    "age": (0, 120),
    "length_of_stay": (1, 2**31 - 1),
    "days_between": (1, 30),
}

# (table, column, parent table)
FOREIGN_KEYS = (
    ("admissions", "patient_id", "patients"),
    *((table, column, "admissions") for table, column in STAY_FOREIGN_KEYS.items()),
    ("readmissions", "readmission_admission_id", "admissions"),
)

# Approximate upper bound on the keys aggregated per task, regardless of table size.
KEYS_PER_TASK = 500_000


class ConstraintError(ValueError):
    """Raised when a table violates a constraint and cannot be loaded."""


def broken_rules(
    table: str, extra_checks: Mapping[tuple[str, str], Column] | None = None
) -> Column:
    """Return an array of each row's ``(column_name, rule)`` violations. A null violates only ``not_null``."""
    checks = dict(extra_checks or {})
    for name, dtype in HOSPITAL_SCHEMAS[table].items():
        value = nan_to_null(name) if dtype == "double" else F.col(name)
        if name not in OPTIONAL_COLUMNS:
            checks[name, "not_null"] = value.isNull()
        if name in ALLOWED_VALUES:
            checks[name, "allowed"] = ~value.isin(*ALLOWED_VALUES[name])
        if name in ALLOWED_RANGES:
            checks[name, "range"] = ~value.between(*ALLOWED_RANGES[name])
        if name == "discharge_date":
            checks[name, "date_order"] = value < F.col("admission_date")
    violations = [
        F.when(
            is_violated,
            F.expr(f"named_struct('column_name', '{name}', 'rule', '{rule}')"),
        )
        for (name, rule), is_violated in checks.items()
    ]
    return F.array_compact(F.array(*violations))


def find_row_violations(tables: Tables) -> DataFrame:
    """Return one row per table, row ID, column and violated rule."""
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(get_primary_key(name)).alias("row_id"),
            F.inline(broken_rules(name)),
        )
        for name, df in tables.items()
    ).distinct()


def find_key_violations(tables: Tables) -> DataFrame:
    """Return one row per duplicate primary key and per foreign key value missing from its parent table."""
    spark = tables["admissions"].sparkSession
    row_counts = dict(
        zip(tables, run_concurrently(spark, [df.count for df in tables.values()]))
    )

    def count_key_values(
        key_columns: list[tuple[str, str]], violation_type: str
    ) -> DataFrame:
        keys_df = union_all(
            tables[table].selectExpr(
                f"{source_index} AS source", f"{column} AS key_value"
            )
            for source_index, (table, column) in enumerate(key_columns)
        )
        table_names, column_names = map(list, zip(*key_columns))
        return _count_keys(
            keys_df.filter("key_value IS NOT NULL"),
            sum(map(row_counts.get, table_names)),
        ).select(
            F.get(F.lit(table_names), "source").alias("table_name"),
            F.get(F.lit(column_names), "source").alias("column_name"),
            "key_value",
            F.lit(violation_type).alias("problem"),
            "row_count",
        )

    violations = [
        count_key_values(
            [(table, get_primary_key(table)) for table in tables], "duplicate"
        ).filter("row_count > 1")
    ]
    for parent in dict.fromkeys(parent for _, _, parent in FOREIGN_KEYS):
        foreign_keys_df = count_key_values(
            [
                (table, column)
                for table, column, target in FOREIGN_KEYS
                if target == parent
            ],
            "dangling",
        )
        parent_keys_df = tables[parent].select(
            F.col(get_primary_key(parent)).alias("key_value")
        )
        violations.append(
            foreign_keys_df.join(parent_keys_df, "key_value", "left_anti")
        )
    return union_all(violations)


def _count_keys(keys_df: DataFrame, size: int) -> DataFrame:
    """Compute ``row_count`` per ``source`` and ``key_value`` in bounded memory, given at most ``size`` input rows.

    Keys are mostly distinct and compress well, so a plain aggregation, whose partitions are sized by bytes, would
    hold many millions per task. Instead, pre-aggregate each batch to reduce hot keys, then derive the number of
    partitions from the row count.
    """
    group_columns = ["source", "key_value"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(group_columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*group_columns, "count_all"]).to_batches()

    partial_counts_df = keys_df.mapInArrow(
        aggregate_batches, f"{keys_df.schema.toDDL()}, count_all bigint"
    )
    repartitioned_df = partial_counts_df.repartition(
        size // KEYS_PER_TASK + 1, "key_value"
    )
    return repartitioned_df.groupBy(group_columns).agg(
        F.sum("count_all").alias("row_count")
    )


def conform_to_schema(
    df: DataFrame, schema: Schema, defaults: Mapping[str, object]
) -> DataFrame:
    """Select the schema's columns, converting NaN to null and filling missing columns with their default or null."""

    def conform_column(name: str, dtype: str) -> Column:
        if name not in df.columns:
            return F.lit(defaults.get(name)).cast(dtype)
        return nan_to_null(name) if dtype == "double" else F.col(name)

    return df.select(
        *[conform_column(name, dtype).alias(name) for name, dtype in schema.items()]
    )


def validate_schema(df: DataFrame, schema: Schema) -> None:
    """Raise ``ConstraintError`` unless the columns and types match the schema exactly, ignoring column order."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but should be {schema.get(name, 'absent')}"
        for name in {**schema, **actual_types}
        if actual_types.get(name) != schema.get(name)
    ]
    if mismatches:
        raise ConstraintError("; ".join(mismatches))


def validate_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``ConstraintError`` if the key column contains nulls or duplicates."""
    violation = (
        df.groupBy(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .orderBy(key)
        .first()
    )
    if violation is not None:
        raise ConstraintError(
            f"{key} must be filled and unique, but is {violation[key]} in {violation['count']} row(s)"
        )
