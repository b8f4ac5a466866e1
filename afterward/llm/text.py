"""Text utilities for word n-gram hashing and span manipulation."""

from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# 2^64 divided by the golden ratio, the standard odd multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of ``width`` words, in order (empty if there are too few words)."""
    n_windows = max(0, len(words) - width + 1)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + n_windows]
    return ngram_hashes


def runs(mask: np.ndarray) -> np.ndarray:
    """Return one (start, exclusive end) row for each run of consecutive True values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def to_code_point_spans(
    encoded: bytes, byte_spans: np.ndarray
) -> list[tuple[int, int]]:
    """Convert UTF-8 byte spans to code point spans. An offset inside a character rounds up to the next character."""
    char_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
    return list(map(tuple, np.searchsorted(char_offsets, byte_spans).tolist()))


def replace_spans(text: str, spans: Iterable[tuple[int, int]], marker: str) -> str:
    """Replace each span with ``marker``, merging overlapping spans into a single replacement."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
