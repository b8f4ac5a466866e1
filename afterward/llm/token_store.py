"""Compressed storage for a tokenized corpus, with random access to individual documents.

A store is a directory: ``frames/`` holds the token files, whose names sort in document order;
``documents/`` maps each document to its file and frame; and ``files/``, written last, lists each file
with its starting token offset.
"""

from collections.abc import Iterator
from io import BufferedReader
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.llm.tasks import (
    SLICE_BYTES,
    new_file,
    open_file,
    to_python_list,
    make_row_batcher,
    iter_slices,
    sanitize_text,
)
from afterward.llm.token_files import TokenFileWriter, read_documents
from afterward.llm.tokenizing import distribute_tokenizer
from afterward.operators.ordering import with_running_totals
from afterward.session import get_shuffle_partitions
from afterward.sources.files import get_qualified_uri

DOCUMENT_SCHEMA = "doc_id bigint, file string, frame int, n_tokens bigint"
FILE_SCHEMA = "file string, n_documents bigint, n_tokens bigint, start bigint"
TOKEN_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 256 * 2**20,
    level: int = 3,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new store in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored, ordered by text hash,
    and can be spread across tasks if their texts differ. Rows with a null id cannot be looked up and are dropped.
    Other columns are ignored, and empty input produces an empty store. Task retries are idempotent.
    """
    spark = docs.sparkSession
    frames_dir = get_qualified_uri(spark, f"{store_dir}/frames")
    get_tokenizer = distribute_tokenizer(spark, tokenizer_path)
    to_batches = make_row_batcher(DOCUMENT_SCHEMA)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_ids, offsets = get_tokenizer().encode(
                    to_python_list(batch["text"][row_slice]), end_id
                )
                yield from zip(
                    to_python_list(batch["doc_id"][row_slice]),
                    np.split(token_ids, offsets[1:-1]),
                )

    def write_files(documents: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        for file_index, first_doc in enumerate(documents):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
            with new_file(f"{frames_dir}/{file_name}") as sink:
                writer = TokenFileWriter(
                    sink,
                    2 if max(get_tokenizer().vocabulary_size, end_id) < 2**16 else 4,
                    level,
                )
                for doc_id, token_ids in chain([first_doc], documents):
                    yield doc_id, file_name, writer.n_documents, len(token_ids)
                    writer.add(doc_id, token_ids)
                    if writer.n_bytes >= file_bytes:
                        break
                writer.finish()

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
    )
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        texts.filter("doc_id IS NOT NULL")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    doc_index = sorted_docs.mapInArrow(
        lambda batches: to_batches(write_files(tokenize_batches(batches))),
        DOCUMENT_SCHEMA,
    )
    doc_index.write.parquet(f"{store_dir}/documents")

    agg_exprs = F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    files = (
        spark.read.schema(DOCUMENT_SCHEMA)
        .parquet(f"{store_dir}/documents")
        .groupBy("file")
        .agg(*agg_exprs)
    )
    running_totals = with_running_totals(files, ["file"], {"tokens": F.col("n_tokens")})
    start_offset = F.col("tokens_so_far") - F.col("n_tokens")
    running_totals.select(*files.columns, start_offset.alias("start")).write.parquet(
        f"{store_dir}/files"
    )


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (token offset in the store), ``n_tokens`` and ``token_ids`` (little-endian uint32).

    If ``doc_ids`` (a DataFrame with a ``doc_id`` column) is given, only those documents' frames are fetched and
    decompressed; unknown ids are ignored. A frame checksum mismatch fails the job.
    """
    frames_dir = get_qualified_uri(spark, f"{store_dir}/frames")
    to_batches = make_row_batcher(TOKEN_SCHEMA)
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{store_dir}/files")
    if doc_ids is not None:
        doc_index = (
            spark.read.schema(DOCUMENT_SCHEMA)
            .parquet(f"{store_dir}/documents")
            .join(doc_ids, "doc_id", "left_semi")
        )
        files = files.join(
            doc_index.groupBy("file").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            ),
            "file",
        )
    buffer_size = SLICE_BYTES if doc_ids is None else 2**13

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with BufferedReader(
                open_file(f"{frames_dir}/{entry['file']}"), buffer_size
            ) as source:
                for doc_id, token_offset, token_ids in read_documents(
                    source, entry.get("frames")
                ):
                    yield doc_id, entry["start"] + token_offset, len(
                        token_ids
                    ), token_ids.astype("<u4").tobytes()

    repartitioned = files.repartition(get_shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        lambda batches: to_batches(read_files(batches)), TOKEN_SCHEMA
    )
