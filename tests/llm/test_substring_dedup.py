"""Tests that substring deduplication removes repeats at any offset and preserves first occurrences and other text."""

from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from afterward.llm import queries
from afterward.llm.substring_dedup import (
    GEAR_TABLE,
    MAX_CHUNK_BYTES,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
    words,
)

REACH, MIN_BYTES = 20, 128


def split_into_chunks(text: str) -> list[bytes]:
    encoded = text.encode()
    return [
        encoded[start:end]
        for start, end in pairwise(find_chunk_boundaries(encoded, REACH))
    ]


@given(
    st.binary(max_size=700) | st.binary(max_size=30).map(lambda pattern: 20 * pattern),
    st.integers(1, 40),
)
def test_chunk_boundaries_match_local_maxima_of_reference_gear_hash(data, radius):
    hashes, rolling_hash = [], 0
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        hashes.append(rolling_hash)
    windows = [
        hashes[max(0, i - radius) : i] + hashes[i + 1 : i + radius + 1]
        for i in range(len(data))
    ]
    peaks = set()
    for i, neighbors in enumerate(windows):
        if hashes[i] >= max(neighbors, default=0) and peaks.isdisjoint(
            range(i + 1 - radius, i + 1)
        ):
            peaks.add(i + 1)
    boundaries = find_chunk_boundaries(data, radius)

    assert (
        gear_hashes(data).tolist() == hashes
        and peaks <= set(boundaries)
        and boundaries[0] == 0
    )
    assert all(
        end in {*peaks, len(data)} or end - start == MAX_CHUNK_BYTES
        for start, end in pairwise(boundaries)
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2000, 1)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks("moved " + text[:5000] + "x" + text[5000:]))
        )
        <= 5
    )


def test_keeps_long_repeated_passages_only_in_first_document(spark):
    passages = [generate_text(51, seed) for seed in range(150)]
    texts = [
        f"{generate_text(30 + doc_id % 7, 1000 + doc_id)} {passages[doc_id % 150]} {generate_text(40, 2000 + doc_id)}"
        for doc_id in range(450)
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, enumerate(texts))))

    for doc_id, text in enumerate(texts):
        deduplicated = actual[doc_id]["deduplicated_text"]
        passage = passages[doc_id % 150]
        assert (
            MIN_BYTES <= actual[doc_id]["shared_bytes"] <= len(passage.encode()) + REACH
        )
        if doc_id < 150:
            assert deduplicated == text and actual[doc_id]["removed_spans"] == []
            continue
        (span,) = actual[doc_id]["removed_spans"]
        assert deduplicated == text[: span["start"]] + text[span["end"] :] and set(
            deduplicated.split()
        ) <= set(text.split())
        assert (
            text[span["start"] : span["end"]] in f"{passage} "
            and passage not in deduplicated
        )


def test_detects_short_period_passages_regardless_of_prefix(spark):
    passages = [f"{word} and " * 30 for word in dict.fromkeys(words(40, 1))]
    texts = [
        f"{generate_text(30, doc_id)} {passage}{generate_text(30, 1000 + doc_id)}"
        for doc_id, passage in enumerate(2 * passages)
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, enumerate(texts))))

    for doc_id, passage in enumerate(passages, len(passages)):
        assert (
            actual[doc_id]["shared_bytes"] >= MIN_BYTES
            and passage not in actual[doc_id]["deduplicated_text"]
        )


def test_removed_spans_match_sequential_scan(spark, corpus_dir, texts):
    actual = collect_by_id(queries.repeated_passages(spark, corpus_dir))
    seen = set()

    assert actual.keys() == texts.keys() and any(
        row["has_repeats"] for row in actual.values()
    )
    for doc_id, text in sorted(texts.items()):
        runs = [0]
        for chunk in split_into_chunks(text or ""):
            runs.append(runs.pop() + len(chunk) if chunk in seen else 0)
            seen.add(chunk)
        long_runs, row = [size for size in runs if size >= MIN_BYTES], actual[doc_id]
        assert row["n_removed_spans"] == len(long_runs) and (
            row["text"] != text
        ) == bool(long_runs)
        assert sum(long_runs) / 2 <= row["n_removed_chars"] <= sum(long_runs)


def test_handles_edge_case_rows_and_empty_input(spark):
    text = generate_text(200, 1)
    cjk_text = "".join(chr(0x4E00 + 7 * i % 997) for i in range(400))
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (3, None),
        (4, ""),
        (5, cjk_text),
        (6, f"前{cjk_text}後"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (7, "=" * 50_000)]), "removed_spans", "digest", "owner"
    )
    actual = sorted(
        collect_rows(remove_repeated_passages(docs_df)),
        key=lambda row: row["doc_id"] or 0,
    )
    deduplicated = [row["deduplicated_text"] for row in actual]

    assert deduplicated[:7] == [text, text, text, "", None, "", cjk_text] and {
        row["owner"] for row in actual
    } == {"mine"}
    assert (
        deduplicated[7].startswith("前")
        and deduplicated[7].endswith("後")
        and len(deduplicated[7]) < 100
        and 0 < len(deduplicated[8]) < 1000
    )
    assert collect_rows(remove_repeated_passages(docs_df.limit(0))) == []
