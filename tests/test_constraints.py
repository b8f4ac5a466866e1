"""Tests that key constraints are validated in partitions of bounded size."""

from pyspark.sql import functions as F

from afterward.operators import constraints
from afterward.sources.schemas import HOSPITAL_SCHEMAS, get_primary_key


def test_partitions_scale_with_key_count_and_hot_key_is_fully_counted(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    tables = {}
    for name in HOSPITAL_SCHEMAS:
        foreign_key_exprs = [
            f"0L AS {column}"
            for table, column, _ in constraints.FOREIGN_KEYS
            if table == name
        ]
        tables[name] = spark.range(1).selectExpr(
            f"id AS {get_primary_key(name)}", *foreign_key_exprs
        )
    lab_exprs = "id % 600000 AS lab_id", "if(id = 0, NULL, 7L) AS admission_id"
    violations_df = constraints.find_key_violations(
        tables | {"lab_results": spark.range(1_200_000).selectExpr(*lab_exprs)}
    )
    partition_counts = (
        violations_df.groupBy(F.spark_partition_id(), "problem", "row_count")
        .agg(F.count("*").alias("keys"))
        .collect()
    )

    assert max(row.keys for row in partition_counts) <= 500_000
    assert (
        sum(
            row.keys
            for row in partition_counts
            if (row.problem, row.row_count) == ("duplicate", 2)
        )
        == 600_000
    )
    assert [
        (row.row_count, row.keys)
        for row in partition_counts
        if row.problem == "dangling"
    ] == [(1_199_999, 1)]
