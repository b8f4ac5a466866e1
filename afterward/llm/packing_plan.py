"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Pieces of the same length are interchangeable, so both steps handle them in bulk. Running time and plan size
depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assignment of ``n_pieces`` equal-length pieces, starting at ``first_rank``, to consecutive sequences at ``offset``."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences that currently contain the same piece lengths."""

    room: int
    first: int
    size: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``histogram[length]`` pieces of each length to sequences of size ``capacity``, numbered from 0.

    Each length adds a few runs of sequences, and each fill more than halves a run's remaining capacity, so there are
    O(capacity * log(capacity)) placements.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    planner = _PackingPlanner(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    for length in lengths:
        while planner.waiting[length] and (
            dominant_lengths := dominant_set(planner.waiting, length)
        ):
            planner.fix(dominant_lengths)
    for length in lengths:
        planner.best_fit(length)
    return planner.placements


def dominant_set(pending_counts: np.ndarray, length: int) -> list[int] | None:
    """Return up to three lengths, ``length`` first, that form a whole sequence in some optimal packing, or ``None``.

    ``pending_counts`` holds the number of unassigned pieces of each length up to the capacity. Set A dominates set B if
    B can be partitioned into groups that each fit within a different piece of A (Martello and Toth, 1990).
    """
    free_space = len(pending_counts) - 1 - length
    other_counts = pending_counts[: free_space + 1].copy()
    other_counts[length : length + 1] -= 1
    if other_counts[free_space]:
        return [length, free_space]
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return [length]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit. Pair each candidate with the longest preceding one that still fits.
    longest = int(candidates[-1])
    rest = candidates[:-1]
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_indices >= 0]
    shorter = candidates[pair_indices[pair_indices >= 0]]
    if longest >= (longer + shorter).max(initial=0):
        return [length, longest]
    second = int(rest[rest <= free_space - longest].max(initial=0))
    return [length, longest, second] if second >= shorter.max() else None


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._histogram = histogram
        self._capacity = capacity
        self._open: list[_SequenceRun] = []
        self._n_sequences = 0
        self.waiting = np.zeros(capacity + 1, np.int64)
        self.waiting[list(histogram)] = list(histogram.values())
        self.placements: list[Placement] = []

    def fix(self, lengths: list[int]) -> None:
        """Finalize as many sequences with these piece lengths as possible. Removing pieces preserves dominance."""
        required_counts = Counter(lengths)
        run = self._new_run(
            min(
                int(self.waiting[length]) // per_sequence
                for length, per_sequence in required_counts.items()
            )
        )
        for length, per_sequence in required_counts.items():
            run = self._fill(run, length, per_sequence)

    def best_fit(self, length: int) -> None:
        """Assign each pending piece to the fullest sequence it fits in, which stays the best fit until no more fit."""
        while n_pending := int(self.waiting[length]):
            run_idx = bisect_left(self._open, (length,))
            if run_idx < len(self._open):
                run = self._open.pop(run_idx)
            else:
                run = self._new_run(max(1, n_pending // (self._capacity // length)))
            per_sequence = min(run.room // length, n_pending)
            n_used = min(run.size, n_pending // per_sequence)
            insort(
                self._open, self._fill(run._replace(size=n_used), length, per_sequence)
            )
            if n_used < run.size:
                insort(
                    self._open,
                    _SequenceRun(run.room, run.first + n_used, run.size - n_used),
                )

    def _new_run(self, size: int) -> _SequenceRun:
        self._n_sequences += size
        return _SequenceRun(self._capacity, self._n_sequences - size, size)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_rank = self._histogram[length] - int(self.waiting[length])
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length,
                first_rank,
                run.size * per_sequence,
                per_sequence,
                run.first,
                offset,
            )
        )
        self.waiting[length] -= run.size * per_sequence
        return run._replace(room=run.room - per_sequence * length)
