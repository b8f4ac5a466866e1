"""Substring deduplication using content-defined chunking.

A gear rolling hash runs over each text, and a chunk ends wherever the hash is a local maximum within a fixed radius
(Bjørner et al., 2010). Boundaries depend only on nearby bytes, so a passage yields the same chunks regardless of
its offset or any earlier insertions. Chunks are deduplicated by digest, keeping the first occurrence.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from afterward.llm.tasks import (
    annotate,
    to_python_list,
    make_row_batcher,
    iter_slices,
    temp_column_name,
    sanitize_text,
)
from afterward.llm.text import SPANS_TYPE, to_code_point_spans, replace_spans, runs
from afterward.operators.joins import lookup
from afterward.sources.scratch import materialize_as_parquet

# A random 16-bit value for each byte. The hash shifts left one bit per byte, so it depends on the last 16 bytes.
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([value])) >> 48 for value in range(256)], np.uint16
)
MAX_CHUNK_BYTES = 256

_WHITESPACE_PATTERN = re.compile(r"\s")
_MAX_WORD_LENGTH = 32


def remove_repeated_passages(
    docs: DataFrame, radius: int = 20, min_bytes: int = 128
) -> DataFrame:
    """Add or replace ``removed_spans`` (in code points), ``deduplicated_text`` and ``shared_bytes``.

    A chunk is a duplicate if it occurs in a document with a smaller ``doc_id`` or earlier in the same text. Runs of
    duplicates of at least ``min_bytes`` are trimmed to word boundaries and removed; shorter runs are kept as common
    phrases. Chunks average ``2 * radius + 1`` bytes, and about one chunk remains at each end of a passage.
    ``shared_bytes`` is the total size of such runs shared with another document, including first occurrences.

    Null and empty texts are unchanged. Rows that share an id are not deduplicated against each other, and rows with
    a null id are deduplicated only within their own text. Empty input returns an empty DataFrame.
    """
    chunks = _build_chunk_digest_table(docs, radius)
    first_occurrences = (
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    shared_col = temp_column_name()
    earlier_col = temp_column_name()
    result_col = temp_column_name()
    earlier_digest = F.when(F.col("doc_id") > F.col("owner"), F.col("digest"))
    duplicates = (
        lookup(chunks, first_occurrences, "digest", "inner")
        .groupBy("doc_id")
        .agg(
            F.collect_set("digest").alias(shared_col),
            F.collect_set(earlier_digest).alias(earlier_col),
        )
    )
    schema = f"spans {SPANS_TYPE}, text string, shared_bytes bigint"
    to_batches = make_row_batcher(schema)

    def deduplicate_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in iter_slices(columns[0]):
                documents = zip(
                    *(to_python_list(column[row_slice]) for column in columns)
                )
                rows = (
                    _deduplicate_text(*document, radius, min_bytes)
                    for document in documents
                )
                yield from (batch.to_struct_array() for batch in to_batches(rows))

    dedup_udf = F.arrow_udf(deduplicate_batches, schema).asNondeterministic()
    digests = (F.coalesce(name, F.array()) for name in (shared_col, earlier_col))
    annotated = docs.join(duplicates, "doc_id", "left").withColumn(
        result_col, dedup_udf(sanitize_text(), *digests)
    )
    output_cols = {
        "removed_spans": F.col(result_col)["spans"],
        "deduplicated_text": F.coalesce(F.col(result_col)["text"], "text"),
        "shared_bytes": F.col(result_col)["shared_bytes"],
    }
    return annotated.withColumns(output_cols).drop(shared_col, earlier_col, result_col)


def gear_hashes(encoded: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte by doubling the window four times."""
    hashes = GEAR_TABLE.take(np.frombuffer(encoded, np.uint8))
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


def find_chunk_boundaries(encoded: bytes, radius: int) -> list[int]:
    """Return the byte offsets of the chunk boundaries, including 0 and the text's length.

    Text with a short period has equal peaks close together. Peaks within ``radius`` of the previous boundary are
    skipped, so such text yields identical chunks wherever it starts. Long regions with no peak are split by length.
    """
    hashes = gear_hashes(encoded)
    padding = np.zeros(radius, np.uint16)
    rolling_max = np.concatenate((padding, hashes, padding))
    width = 1
    while width < radius:
        step = min(width, radius - width)
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        width = width + step
    peaks = (
        np.flatnonzero(
            hashes >= np.maximum(rolling_max[: len(hashes)], rolling_max[radius + 1 :])
        )
        + 1
    )
    boundaries = peaks[:1].tolist()
    for peak in peaks.tolist():
        if peak - boundaries[-1] > radius:
            boundaries.append(peak)
    chunk_spans = pairwise([0, *boundaries, len(encoded)])
    return [
        *(
            offset
            for start, end in chunk_spans
            for offset in range(start, end, MAX_CHUNK_BYTES)
        ),
        len(encoded),
    ]


def _hash_chunks(encoded: bytes, boundaries: list[int]) -> list[int]:
    """Return signed 64-bit digests. A collision affects an isolated chunk, almost always too short to be removed."""
    return [
        xxh3_64_intdigest(encoded[start:end]) - 2**63
        for start, end in pairwise(boundaries)
    ]


def _build_chunk_digest_table(docs: DataFrame, radius: int) -> DataFrame:
    """Return each document's distinct chunks as ``doc_id`` and ``digest``, materialized for the count and the join."""

    def compute_chunk_digests(texts: list[str]) -> Iterator[tuple]:
        for encoded in map(str.encode, texts):
            yield (
                list(
                    set(_hash_chunks(encoded, find_chunk_boundaries(encoded, radius)))
                ),
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    materialized = materialize_as_parquet(
        annotate(texts, "digests array<bigint>", compute_chunk_digests).drop("text")
    )
    return materialized.select("doc_id", F.explode("digests").alias("digest"))


def _deduplicate_text(
    text: str,
    shared_digests: np.ndarray,
    earlier_digests: np.ndarray,
    radius: int,
    min_bytes: int,
) -> tuple:
    """Return the removed spans, the deduplicated text (None if there are no spans) and the shared byte count."""
    encoded = text.encode()
    boundaries = find_chunk_boundaries(encoded, radius)

    def find_passages(mask: list[bool]) -> np.ndarray:
        byte_spans = np.array(boundaries)[runs(np.array(mask, bool))]
        return byte_spans[byte_spans[:, 1] - byte_spans[:, 0] >= min_bytes]

    seen = set(earlier_digests.tolist())
    shared = set(shared_digests.tolist())
    is_duplicate = []
    is_shared = []
    for digest in _hash_chunks(encoded, boundaries):
        is_duplicate.append(digest in seen)
        is_shared.append(digest in shared)
        seen.add(digest)
    if not (shared or any(is_duplicate)):
        return [], None, 0
    spans = [
        _trim_to_word_boundaries(text, start, end)
        for start, end in to_code_point_spans(encoded, find_passages(is_duplicate))
    ]
    return (
        spans,
        replace_spans(text, spans, "") if spans else None,
        int(np.diff(find_passages(is_shared)).sum()),
    )


def _trim_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to start and end after whitespace, if there is any within ``_MAX_WORD_LENGTH`` characters."""
    if start and (
        first_match := _WHITESPACE_PATTERN.search(
            text, start - 1, min(end, start + _MAX_WORD_LENGTH)
        )
    ):
        start = first_match.end()
    if end < len(text):
        end = max(
            (
                match.end()
                for match in _WHITESPACE_PATTERN.finditer(
                    text, max(start, end - _MAX_WORD_LENGTH), end
                )
            ),
            default=end,
        )
    return start, end
