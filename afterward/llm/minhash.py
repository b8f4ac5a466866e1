"""Text shingling, exact Jaccard similarity and MinHash signatures."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from afterward.llm.text import window_hashes

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, signature array<bigint>"
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``min_percent``. The false
    negative rate is at most ``miss_probability`` for pairs at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self):
        if self.min_matches < 1:
            raise ValueError(
                "too few coordinates for this similarity and miss probability"
            )

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of matching coordinates for a candidate pair, derived from the binomial CDF."""
        threshold = self.min_percent / 100
        n = self.coordinates
        cdf = accumulate(
            comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_probability for probability in cdf)

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A short text with at least one word yields one shingle."""
        words = text.encode().lower().split()
        hashes = np.sort(
            window_hashes(words, max(1, min(len(words), self.shingle_words)))
        )
        return (
            hashes[np.concatenate((hashes[1:] != hashes[:-1], [True]))]
            if words
            else hashes
        )

    def suffices(
        self, intersection_size: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )

    def holds(self, left: str, right: str) -> bool:
        """Check whether two texts are near-duplicates. Both must contain at least one word."""
        shingle_sets = self.shingles(left), self.shingles(right)
        return self.suffices(
            len(np.intersect1d(*shingle_sets, assume_unique=True)),
            sum(map(len, shingle_sets)),
        )

    def sketches(self, texts: list[str]) -> Iterator[tuple]:
        """Yield one ``SKETCH_SCHEMA`` row per text.

        Each coordinate holds the minimum shingle under its permutation. That value is salted per coordinate to form
        a 64-bit token, so two signatures share a token exactly when they match at that coordinate.
        """
        salts = np.array(
            [xxh3_64_intdigest(b"", seed) for seed in range(self.coordinates)],
            np.uint64,
        )
        multipliers = (salts >> 32).astype(np.uint32)[:, None] | 1
        coordinate_indices = np.arange(self.coordinates)
        for shingles in map(self.shingles, texts):
            if not len(shingles):
                yield 0, None, None
                continue
            keys = (shingles ^ shingles >> 32).astype(np.uint32) | 1
            starts = range(0, len(keys), _SHINGLES_PER_BATCH)
            batch_argmins = np.array(
                [
                    start
                    + (multipliers * keys[start : start + _SHINGLES_PER_BATCH]).argmin(
                        axis=1
                    )
                    for start in starts
                ]
            )
            argmins = (
                batch_argmins[
                    (multipliers.T * keys[batch_argmins]).argmin(axis=0),
                    coordinate_indices,
                ]
                if len(batch_argmins) > 1
                else batch_argmins[0]
            )
            yield len(shingles), xxh3_128_digest(shingles), (
                shingles[argmins] ^ salts
            ).view(np.int64)


class ShingleSets:
    """Exact shingle sets for a batch of texts, stored as bitsets over the shingles that occur in more than one text."""

    def __init__(self, similarity: SimilarityConfig, texts: list[str]):
        shingle_sets = list(map(similarity.shingles, texts))
        self._similarity = similarity
        self._sizes = np.array(list(map(len, shingle_sets)))
        _, shingle_ids, doc_freq = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        words_per_bitset = np.count_nonzero(doc_freq > 1) // 64 + 1
        text_indices = np.repeat(np.arange(len(shingle_sets)), self._sizes)[is_shared]
        bit_indices = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
        self._bits = np.zeros((len(shingle_sets), words_per_bitset), np.uint64)
        np.add.at(
            self._bits.ravel(),
            text_indices * words_per_bitset + bit_indices // 64,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )

    def near_copies(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in ``candidates`` whose texts are near-duplicates of the text at ``text_idx``."""
        intersection_sizes = np.bitwise_count(
            self._bits[candidates] & self._bits[text_idx]
        ).sum(axis=1, dtype=np.int64)
        return candidates[
            self._similarity.suffices(
                intersection_sizes, self._sizes[candidates] + self._sizes[text_idx]
            )
        ]
