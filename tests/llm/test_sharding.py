"""Tests that sharding gives each row a unique position in a permutation determined only by the IDs and seed."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from afterward.llm import queries
from afterward.llm.sharding import assign_shards, permute_index, write_shards
from afterward.operators import ordering
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_rows,
    has_no_python_udfs,
    with_conflicting_columns,
)


def permutation(spark, count: int, seed: int = 0) -> np.ndarray:
    return (
        spark.range(count)
        .select(permute_index(F.col("id"), count, seed))
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 101, 4097])
def test_cycle_walking_produces_permutation_for_any_count(spark, count):
    assert sorted(permutation(spark, count)) == list(range(count))


def test_permutation_is_uncorrelated_and_depends_on_seed(spark):
    positions = permutation(spark, 20_000)
    assert (
        abs(np.corrcoef(positions[:-1], positions[1:])[0, 1])
        < 0.03
        > abs(np.corrcoef(positions, range(20_000))[0, 1])
    )
    assert (
        min(Counter(positions[:1600] % 16).values()) > 60
        and (positions == permutation(spark, 20_000, 1)).sum() < 10
    )


def test_very_large_counts_do_not_overflow(spark):
    count = 10**12 + 39
    positions = (
        spark.range(count - 500, count)
        .select(permute_index(F.col("id"), count, 0))
        .toArrow()[0]
        .to_pylist()
    )
    assert len(set(positions)) == 500 and 0 <= min(positions) <= max(positions) < count


def test_shards_are_balanced_contiguous_and_independent_of_input_order(
    spark, corpus_dir, texts
):
    assignments_df = queries.shard_assignments(spark, corpus_dir)
    actual = collect_by_id(assignments_df)

    assert has_no_python_udfs(assignments_df)
    assert sorted(row["slot"] * 16 + row["shard"] for row in actual.values()) == list(
        range(len(texts))
    )
    reordered = collect_by_id(assign_shards(documents(spark, reversed(texts.items()))))
    for doc_id, text in texts.items():
        encoded = (text or "").encode()
        assignment = (reordered[doc_id]["shard"], reordered[doc_id]["slot"])
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            len(encoded) + 1,
            zlib.crc32(encoded),
            "rows",
            *assignment,
            None,
        )


def test_writes_edge_case_rows_to_assigned_file_and_offset(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, "same"),
        (1, "same"),
        (1, "other"),
        *((doc_id, "") for doc_id in range(2, 20)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "shard", "slot", "rows_so_far"
    )
    sharded_df = assign_shards(docs_df, shards=3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=5)
    actual = collect_rows(sharded_df)

    assert sorted(row["slot"] * 3 + row["shard"] for row in actual) == list(
        range(len(rows))
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        (path,) = (
            tmp_path / f"shards/shard={row.pop('shard')}/part={row['slot'] // 5}"
        ).glob("*.parquet")
        assert pq.ParquetFile(path).read().to_pylist()[row["slot"] % 5] == row
    assert collect_rows(assign_shards(docs_df.limit(0))) == []


@pytest.mark.parametrize("crowded_id", ["NULL", "7"])
def test_row_numbering_distributes_skewed_key_across_tasks(
    spark, configure, monkeypatch, crowded_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    checkpoint_dfs = []
    original_checkpointed = ordering.checkpointed
    monkeypatch.setattr(
        ordering,
        "checkpointed",
        lambda df: checkpoint_dfs.append(original_checkpointed(df))
        or checkpoint_dfs[-1],
    )
    docs_df = spark.range(9000).selectExpr(
        f"if(id < 3000, {crowded_id}, id) AS doc_id", "'same' AS text"
    )
    actual = collect_rows(assign_shards(docs_df))

    assert sorted(row["slot"] * 16 + row["shard"] for row in actual) == list(
        range(9000)
    )
    rows_per_task = Counter(row["_range"] for row in collect_rows(checkpoint_dfs[-1]))
    assert rows_per_task.total() == 3000 and max(rows_per_task.values()) < 750
