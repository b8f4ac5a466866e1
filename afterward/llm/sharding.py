"""Deterministic shuffling into shards with equal row counts, using only native Spark expressions.

Rows are indexed in id order, and a keyed Feistel permutation with cycle walking (Black and Rogaway, 2002) maps
each index to its shuffled position. Shard and slot are computed arithmetically from that position, so there is no
sort on a random key and the result does not depend on how the input is partitioned or ordered.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.llm.tasks import temp_column_name
from afterward.operators.joins import lookup
from afterward.operators.ordering import with_row_number, with_running_totals
from afterward.sources.scratch import materialize_as_parquet

FEISTEL_ROUNDS = 6


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (contiguous from 0). Shard row counts differ by at most one.

    Every row gets a unique position, regardless of its text. Rows with a null id are numbered first. Rows that
    share an id are numbered in text hash order, across multiple tasks if the id is skewed. Empty input returns an
    empty DataFrame.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    offset_col = temp_column_name()
    rank_col = temp_column_name()
    position_col = temp_column_name()
    counts = with_running_totals(
        docs.groupBy("doc_id").count(), ["doc_id"], {"rows": F.col("count")}
    )
    offsets = counts.select(
        "doc_id", (F.col("rows_so_far") - F.col("count")).alias(offset_col)
    )
    ranked = _number_duplicate_rows(
        docs, counts.filter("count > 1").select("doc_id"), rank_col
    )
    numbered = lookup(ranked, offsets, "doc_id", "inner", match_null=True)
    shuffled = numbered.withColumn(
        position_col,
        permute_index(F.col(offset_col) + F.col(rank_col), docs.count(), seed),
    )
    shard_cols = {
        "shard": (F.col(position_col) % shards).cast("int"),
        "slot": _integer_divide(F.col(position_col), shards),
    }
    return shuffled.withColumns(shard_cols).drop(offset_col, rank_col, position_col)


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory, with one file per ``shard=S/part=P`` partition.

    Part P holds the slots starting at ``P * rows_per_file``, in order, so a reader can compute a slot's file and
    row, and large shards are written in parallel. An existing ``part`` column is replaced.
    """
    with_part = sharded.withColumn(
        "part", _integer_divide(F.col("slot"), rows_per_file)
    )
    ordered = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map ``index`` to its position in a keyed permutation of ``0 .. count - 1``.

    The Feistel network's domain size is the smallest perfect square that is at least ``count``. Out-of-range results
    are re-encrypted until they are in range (cycle walking). The number of unused values, at most twice the square
    root of the domain size, bounds both the length of a walk and the number of rows that need one.
    """
    radix = isqrt(max(0, count - 1)) + 1

    def feistel_round(value: Column, round_idx: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_idx, right), radix)) % radix
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(F.lit(list(range(FEISTEL_ROUNDS))), value, feistel_round)

    def cycle_walk(value: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.when(value < count, 0).otherwise(radix * radix - count)
        )
        return F.aggregate(
            steps,
            value,
            lambda acc, _: F.when(acc < count, acc).otherwise(encrypt(acc)),
        )

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))),
        index.cast("bigint"),
        feistel_round,
        cycle_walk,
    )


def _number_duplicate_rows(
    docs: DataFrame, duplicate_ids: DataFrame, output_col: str
) -> DataFrame:
    """Number the rows of each id from 0. Only rows in ``duplicate_ids`` are sorted, in balanced range partitions."""
    if duplicate_ids.isEmpty():
        return docs.withColumn(output_col, F.lit(0))
    unique, duplicates = (
        lookup(docs, duplicate_ids, "doc_id", how, match_null=True)
        for how in ("left_anti", "left_semi")
    )
    # The serial breaks ties so range boundaries can split identical rows. Materialize it to be stable across retries.
    with_serial = duplicates.select(
        "doc_id",
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = with_row_number(
        materialize_as_parquet(with_serial),
        [F.xxhash64("row.text"), "serial"],
        ["doc_id"],
        output_col,
    )
    return unique.withColumn(output_col, F.lit(0)).union(
        numbered.select("row.*", output_col)
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
