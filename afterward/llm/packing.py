"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

The whole corpus is treated as one bin packing problem. Spark counts the pieces of each length, ``packing_plan`` packs
that histogram, and each piece is assigned a position based on its rank among pieces of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.packing_plan import Placement, plan_packing
from afterward.llm.tasks import (
    to_binary_array,
    to_python_list,
    iter_slices,
    temp_column_name,
    sanitize_text,
)
from afterward.llm.tokenizing import distribute_tokenizer
from afterward.operators.ordering import with_row_number
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.tables import create_small_dataframe

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
# Tokenization needs temporary arrays many times the size of the text, and small arrays are cheaper to allocate.
BYTES_PER_STEP = 2**20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    ``start`` is the piece's token offset in its document, and ``token_ids`` are little-endian uint32. A null or
    empty text yields only ``end_id``. Every row is processed, including duplicates and rows with a null id. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    get_tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], BYTES_PER_STEP):
                token_ids, offsets = get_tokenizer().encode(
                    to_python_list(batch["text"][row_slice]), end_id
                )
                n_pieces = -(-np.diff(offsets) // capacity)
                doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
                )
                bounds = np.append(
                    offsets[doc_indices] + piece_indices * capacity, len(token_ids)
                )
                columns = {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "token_ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), 4 * bounds
                    ),
                }
                yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both zero-based, without gaps) to rows of ``doc_id``, ``piece`` and ``length``.

    Existing columns with the added names are overwritten; others are preserved. Pieces of equal length are assigned
    in ``doc_id``, ``piece`` order, and duplicate rows each get their own position. Empty input yields no sequences.
    """
    row_id_col = temp_column_name()
    materialized = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    # Map out-of-range lengths to 0, which the planner rejects, so at most ``capacity + 1`` rows are collected.
    length_bucket = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(materialized.groupBy(length_bucket).count().collect())
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_small_dataframe(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )

    ranked = with_row_number(
        materialized.select(row_id_col, "doc_id", "piece", "length"),
        ["doc_id", "piece", row_id_col],
        ["length"],
        "rank",
    )
    assignments = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
        .select(
            row_id_col,
            F.expr("first_sequence + nth div per_sequence").alias("sequence_id"),
            F.expr("offset + nth % per_sequence * length").alias("offset"),
        )
    )
    return materialized.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
