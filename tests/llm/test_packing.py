"""Tests that packing keeps all tokens, respects capacity, and uses a reduction that preserves optimality."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from afterward.llm import packing_plan, queries
from afterward.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from afterward.llm.packing_plan import dominant_set, plan_packing
from afterward.llm.queries import PACKING_VOCABULARY
from afterward.llm.tokenizing import get_tokenizer_path
from tests.llm.support import (
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)

CAPACITY = 30
LENGTHS = st.lists(
    st.integers(1, CAPACITY) | st.integers(6, 16), min_size=1, max_size=9
)


@cache
def fewest_bins(lengths: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    """Return the optimal bin count by exhaustive search. ``rooms`` holds each open bin's remaining capacity."""
    if not lengths:
        return len(rooms)
    choices = [
        (*rooms[:i], remaining - lengths[0], *rooms[i + 1 :])
        for i, remaining in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(lengths[1:], tuple(sorted(choice)))
        for choice in choices
        if min(choice) >= 0
    )


def filled(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """Return sequence sizes, asserting that the ``(sequence, offset, length)`` pieces are contiguous and fit."""
    sizes = defaultdict(int)
    for sequence, offset, length in sorted(pieces):
        assert offset == sizes[sequence] and offset + length <= capacity
        sizes[sequence] += length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def get_packed_sizes(lengths: list[int]) -> list[int]:
    plan = plan_packing(Counter(lengths), CAPACITY)
    ranks = sorted(
        (step.length, step.first_rank + i)
        for step in plan
        for i in range(step.n_pieces)
    )
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    pieces = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, n_pieces, per_sequence, first_sequence, offset in plan
        for i in range(n_pieces)
    ]
    return filled(pieces, CAPACITY)


@settings(max_examples=400, deadline=None)
@given(LENGTHS)
def test_dominant_set_preserves_optimality(lengths):
    for length in set(lengths):
        if members := dominant_set(
            np.bincount(lengths, minlength=CAPACITY + 1), length
        ):
            remaining = tuple(sorted((Counter(lengths) - Counter(members)).elements()))
            assert sum(members) <= CAPACITY and len(remaining) == len(lengths) - len(
                members
            )
            assert 1 + fewest_bins(remaining) == fewest_bins(tuple(sorted(lengths)))
    assert len(get_packed_sizes(lengths)) <= fewest_bins(tuple(sorted(lengths))) + 1


@pytest.mark.parametrize(
    ("lengths", "members"),
    [
        ([25, 6], [25]),
        ([20, 10, 1, 1, 1], [20, 10]),
        ([18, 11, 5, 6], [18, 11]),
        ([14, 9, 6, 5], [14, 9, 6]),
        ([14, 10, 8, 8], None),
        ([14, 5, 5, 5], None),
    ],
)
def test_dominance_criteria(lengths, members):
    assert (
        dominant_set(np.bincount(lengths, minlength=CAPACITY + 1), lengths[0])
        == members
    )


def test_batched_best_fit_matches_sequential_best_fit(monkeypatch):
    monkeypatch.setattr(
        packing_plan, "dominant_set", lambda remaining_counts, length: None
    )
    rng = np.random.default_rng(0)
    for lengths in (
        rng.integers(1, upper_bound, 200).tolist()
        for upper_bound in range(2, CAPACITY + 2)
    ):
        sizes = []
        for length in sorted(lengths, reverse=True):
            candidates = [size for size in sizes if size + length <= CAPACITY]
            sizes.append(
                length + (sizes.pop(sizes.index(max(candidates))) if candidates else 0)
            )
        assert sorted(get_packed_sizes(lengths)) == sorted(sizes)


def test_plan_for_billions_of_pieces_is_compact_with_high_utilization():
    histogram = {length: 10**10 // (length + 300) + length for length in range(1, 4097)}
    plan = plan_packing(histogram, 4096)
    n_sequences = max(
        step.first_sequence + step.n_pieces // step.per_sequence for step in plan
    )
    assert (
        len(plan) < 50_000
        and sum(length * count for length, count in histogram.items())
        > 0.999 * 4096 * n_sequences
    )


def test_sample_pieces_match_tokenizer_and_are_all_packed(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_VOCABULARY))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    4096 * piece,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    actual = collect_rows(queries.packed_pieces(spark, corpus_dir))
    sizes = filled(
        [(row["sequence_id"], row["offset"], row["length"]) for row in actual], 4096
    )

    assert sorted(tuple(row.values())[:5] for row in actual) == sorted(expected)
    assert len(sizes) <= sum(sizes) // 4096 + 2


def test_assembles_edge_case_rows_into_sequences(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "x y z"),
        (None, "a " * 7),
        (2, None),
        (3, ""),
        (4, generate_text(20, 1)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "length")
    pieces_df = tokenize_and_split(
        docs_df, get_tokenizer_path(PACKING_VOCABULARY), end_id=1, capacity=8
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "rank", "nth"), 8
    )
    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    actual = collect_rows(packed_df)

    assert Counter(row["doc_id"] for row in actual if row["piece"] == 0) == Counter(
        doc_id for doc_id, _ in rows
    )
    sizes = filled(
        [(row["sequence_id"], row["offset"], row["length"]) for row in actual], 8
    )
    assert [len(ids) // 4 for _, ids in sorted(sequences.items())] == sizes
    assert all(
        sequences[row["sequence_id"]].startswith(row["token_ids"], 4 * row["offset"])
        for row in actual
    )
    assert collect_rows(pack_pieces(pieces_df.limit(0), 8)) == []
    with pytest.raises(ValueError, match="between 1 and 7"):
        pack_pieces(pieces_df, 7)
