"""Tests that queries match their reference SQL on the sample tables and run from the CLI."""

import duckdb
import pytest

from afterward.cli import main
from afterward.llm import queries, statements
from afterward.llm.__main__ import JOBS
from afterward.sources.store import Outputs
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicates: statements.NEAR_DUPLICATES_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, medium_dir),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )


def test_cli_writes_result_table_and_shard_files(spark, small_dir, tmp_path):
    args = [
        "shard_assignments",
        "--data-dir",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--shards",
        "2",
    ]
    main(args, {job.__name__: job for job in JOBS})

    columns = ["doc_id", "shard", "slot"]
    assignments_df = Outputs(spark, str(tmp_path)).table("shard_assignments").read()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(columns),
        assignments_df.select(columns),
    )
