"""A vectorized FM-index over integer symbols (Ferragina and Manzini, 2000)."""

import numpy as np

SAMPLE_RATE = 16


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = (
            np.packbits(bits, bitorder="little")
            .tobytes()
            .ljust((len(bits) // 64 + 1) * 8, b"\0")
        )
        self._words = np.frombuffer(packed, "<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree laid out as one bit vector per level (Claude and Navarro, 2012), which suits large alphabets."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = (symbols & 1 << shift) != 0
            zeros = symbols.compress(~bits)
            self._levels.append((shift, BitVector(bits), len(zeros)))
            symbols = np.concatenate((zeros, symbols.compress(bits)))
        # After the last level, equal symbols are contiguous.
        leaf_starts = np.concatenate(
            ([0], np.flatnonzero(symbols[1:] != symbols[:-1]) + 1)
        )
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its given position. Every symbol must exist in the tree."""
        for shift, bits, n_zeros in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_zeros in self._levels:
            bit = bits.get(positions)
            n_ones = bits.rank(positions)
            symbols = 2 * symbols + bit
            positions = np.where(bit, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """A full-text index for phrase search over a sequence of positive integer symbols."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._counts = np.bincount(symbols)
        self._first_row = np.cumsum(self._counts) - self._counts
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._n_rows = len(symbols)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of rows whose suffixes start with each phrase ``symbols[end - length : end]``.

        Backward search narrows all ranges by one symbol per step, skipping phrases once their range is empty.
        """
        in_alphabet = (symbols > 0) & (symbols < len(self._counts))
        in_alphabet[in_alphabet] = self._counts[symbols[in_alphabet]] > 0
        ranges = np.repeat([[0], [self._n_rows]], len(ends), axis=1)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (ranges[0, active] < ranges[1, active])
            ]
            is_known = in_alphabet[ends[active] - step]
            ranges[:, active[~is_known]] = 0
            active = active[is_known]
            symbol = symbols[ends[active] - step]
            ranges[:, active] = self._first_row[symbol] + self._preceding.rank(
                symbol, ranges[:, active]
            )
        return ranges[0], ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``symbols`` must end with a unique 0 sentinel."""
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        order[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_boundary[:-1]
        )
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length = 2 * prefix_length
    return order
