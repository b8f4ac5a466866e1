"""Detect and remove benchmark contamination using an FM-index per shard of the training text.

Each task splits its documents into shards of a few megabytes, indexes each shard's words, and runs a backward search
for every benchmark phrase. The corpus is scanned once and never shuffled. The benchmark is written to shared
storage and read in batches, so it is neither collected nor broadcast and may be of any size.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.fm_index import FMIndex
from afterward.llm.tasks import (
    SLICE_BYTES,
    annotate,
    to_binary_array,
    open_file,
    to_python_list,
    iter_slices,
    sanitize_text,
)
from afterward.llm.text import SPANS_TYPE, to_code_point_spans, replace_spans, runs
from afterward.sources.scratch import materialize_as_parquet

# The ellipsis counts as a word, so the words around a removed passage cannot form a new matching phrase.
REMOVAL_MARKER = "[…]"

# Map non-alphanumeric ASCII characters to 0, the word delimiter, and lowercase A-Z.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_ITEMS_PER_READ = 4096


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flag every word covered by an n-gram of ``window`` words that also occurs in a benchmark item.

    Matching ignores ASCII case and punctuation, and shorter items are matched as a single phrase. Adds or overwrites
    these columns: ``n_words``, ``n_hit`` (flagged word count), ``item_ids`` (sorted as strings), ``hit_spans`` (runs
    of flagged words, in code points) and ``decontaminated_text`` (each span replaced with ``REMOVAL_MARKER``).

    Null and empty texts have no words and are unchanged. Rows are processed independently, including duplicates and
    rows with a null id. Duplicate items count once; an item with a null id flags words but is omitted from
    ``item_ids``. An empty benchmark flags nothing, and empty input returns an empty DataFrame.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().cast("binary").alias("text")
    )
    item_files = sorted(materialize_as_parquet(items).inputFiles())

    def search(texts: list[str]) -> Iterator[tuple]:
        return _search_shard(texts, _read_benchmark_batches(item_files), window)

    schema = f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {SPANS_TYPE}, decontaminated_text string"
    annotated = annotate(docs, schema, search, shard_bytes)
    return annotated.withColumn(
        "decontaminated_text", F.coalesce("decontaminated_text", "text")
    )


class _NormalizedWords:
    """Normalized words for a batch of texts: ``values``, their ``byte_spans``, and per-text word offsets (``bounds``)."""

    def __init__(self, texts: Sequence[bytes]):
        normalized = b" ".join(texts).translate(_NORMALIZATION_TABLE)
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.byte_spans = runs(np.frombuffer(normalized, np.uint8) != 0)
        starts, ends = self.byte_spans.T
        self.bounds = np.searchsorted(starts, self.text_starts)
        self.values = to_binary_array(
            normalized.translate(None, b"\0"),
            np.concatenate(([0], np.cumsum(ends - starts))),
        )


def _read_benchmark_batches(files: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for path in files:
        with open_file(path) as source:
            for batch in ParquetFile(source).iter_batches(
                _ITEMS_PER_READ, use_threads=False
            ):
                yield from (
                    batch[row_slice] for row_slice in iter_slices(batch["text"])
                )


def _search_shard(
    texts: list[str], item_batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple]:
    text_bytes = [text.encode() for text in texts]
    words = _NormalizedWords(text_bytes)
    encoded_words = pc.dictionary_encode(words.values)
    index = FMIndex(
        np.insert(
            encoded_words.indices.to_numpy() + _FIRST_WORD,
            words.bounds[1:],
            _END_OF_DOCUMENT,
        )
    )
    doc_offsets = words.bounds + np.arange(len(words.bounds))

    # Exclusive end position of the longest match starting at each word.
    match_ends = np.zeros(len(words.values), np.int64)
    item_ids_by_doc = defaultdict(set)
    for items in item_batches:
        phrases = _find_matching_phrases(index, encoded_words.dictionary, items, window)
        if not phrases:
            continue
        low, high, lengths = np.array(list(phrases)).T
        phrase_indices, rows = _expand_ranges(low, high - low)
        positions = index.locate(rows)
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        np.maximum.at(
            match_ends,
            positions - doc_indices,
            positions - doc_indices + lengths[phrase_indices],
        )
        item_ids = list(phrases.values())
        for phrase_idx, matched_doc_idx in set(
            zip(phrase_indices.tolist(), doc_indices.tolist())
        ):
            item_ids_by_doc[matched_doc_idx] |= item_ids[phrase_idx]
    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))

    for doc_indices, (start, end) in enumerate(
        zip(words.bounds.tolist(), words.bounds[1:].tolist())
    ):
        if doc_indices not in item_ids_by_doc:
            yield end - start, 0, [], [], None
            continue
        hit_starts, hit_ends = (runs(is_hit[start:end]) + start).T
        byte_spans = np.column_stack(
            (words.byte_spans[hit_starts, 0], words.byte_spans[hit_ends - 1, 1])
        )
        spans = to_code_point_spans(
            text_bytes[doc_indices], byte_spans - words.text_starts[doc_indices]
        )
        matched_ids = sorted(item_ids_by_doc[doc_indices] - {None})
        yield end - start, int(
            (hit_ends - hit_starts).sum()
        ), matched_ids, spans, replace_spans(texts[doc_indices], spans, REMOVAL_MARKER)


def _find_matching_phrases(
    index: FMIndex, vocabulary: pa.Array, items: pa.RecordBatch, window: int
) -> dict[tuple, set]:
    """Map each distinct matching phrase, keyed by index row range and length, to the ids of the items containing it."""
    words = _NormalizedWords(to_python_list(items["text"]))
    symbols = (
        pc.add(pc.index_in(words.values, vocabulary), _FIRST_WORD)
        .fill_null(0)
        .to_numpy()
    )
    n_words = np.diff(words.bounds)
    phrase_lengths = np.minimum(n_words, window)
    item_indices, ends = _expand_ranges(
        words.bounds[:-1] + phrase_lengths,
        np.where(n_words > 0, n_words - phrase_lengths + 1, 0),
    )
    low, high = index.search(symbols, ends, phrase_lengths[item_indices])

    phrases = defaultdict(set)
    item_ids = to_python_list(items["item_id"])
    for *phrase_key, item_idx in np.column_stack(
        (low, high, phrase_lengths[item_indices], item_indices)
    )[low < high].tolist():
        phrases[tuple(phrase_key)].add(item_ids[item_idx])
    return phrases


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``start .. start + count - 1`` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(starts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )
