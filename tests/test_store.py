"""Tests that table writes are atomic and idempotent."""

import pytest
from pyspark.sql import functions as F

from afterward.sources import store
from afterward.sources.scratch import resolve_shared_dir
from afterward.sources.store import VersionedTable, get_active_versions, load_model
from afterward.sources.tables import collect_if_small, read_table


def numbers(spark, start, end, note):
    return spark.range(start, end, numPartitions=2).withColumn("note", F.lit(note))


def test_replace_overwrites_all_existing_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.add(numbers(spark, 0, 5, "old"), mark=0)
    table.add(numbers(spark, 5, 6, "old"), mark=1)
    table.replace(numbers(spark, 4, 6, "new"))
    assert dict(table.read().collect()) == {4: "new", 5: "new"}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(numbers(spark, 0, 2, "old"))
    with pytest.raises(Exception, match="half-way"):
        table.replace(
            numbers(
                spark,
                0,
                10,
                F.when(F.col("id") < 9, "new").otherwise(F.raise_error("half-way")),
            )
        )
    assert dict(table.read().collect()) == {0: "old", 1: "old"}

    table.replace(numbers(spark, 0, 1, "again"))
    assert dict(table.read().collect()) == {0: "again"}


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 0):
        table.add(numbers(spark, 0, 2, "row"), batch_id)
    assert table.read().count() == 4


def test_upserts_keep_latest_row_per_key_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGE_WIDTH", 3)
    table = VersionedTable(spark, str(tmp_path), key="id")
    for batch_id in range(5):
        table.add(numbers(spark, batch_id, batch_id + 3, batch_id), batch_id)

    assert sorted(table.read().collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 4),
    ]
    assert [
        (version.full, version.mark)
        for version in get_active_versions(spark, str(tmp_path))
    ] == [
        (True, 2),
        (False, 3),
        (False, 4),
    ]


@pytest.mark.parametrize("key", [None, "id"])
def test_compaction_bounds_active_versions_and_write_amplification(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(store, "MERGE_WIDTH", 2)
    table = VersionedTable(spark, str(tmp_path), key)
    for batch_id in range(15):
        table.add(numbers(spark, batch_id, batch_id + 1, batch_id), batch_id)
        assert (
            len(get_active_versions(spark, str(tmp_path))) == (batch_id + 1).bit_count()
        )

    assert sorted(table.read().collect()) == [
        (batch_id, batch_id) for batch_id in range(15)
    ]
    assert spark.read.parquet(f"{tmp_path}/*").count() == 32


def test_missing_tables_and_models_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "model"))
    with pytest.raises(FileNotFoundError, match="patients"):
        read_table(spark, str(tmp_path), "patients")


def test_only_small_tables_are_collected(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    assert resolve_shared_dir("hdfs:///shared", master) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_shared_dir(None, master)
