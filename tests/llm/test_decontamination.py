"""Tests that the FM-index matches a naive search and that decontamination removes all benchmark n-grams."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from afterward.llm import decontamination, queries
from afterward.llm.decontamination import REMOVAL_MARKER, find_contamination
from afterward.llm.fm_index import FMIndex, suffix_array
from afterward.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
    words,
)


def find_contamination_reference(
    texts: dict, items: list[tuple]
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each document's word count, contaminated word count and matching benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index, results = defaultdict(set), {}
    for item_id, item_tokens in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for i in range(max(1, len(item_tokens) - 9)):
            ngram_index[item_tokens[i : i + 10]].add(item_id)
    for doc_id, text in texts.items():
        tokens, hit_positions, item_ids = tokenize(text), set(), set()
        for i, width in (
            (i, width)
            for width in set(map(len, ngram_index))
            for i in range(len(tokens) - width + 1)
        ):
            if tokens[i : i + width] in ngram_index:
                hit_positions.update(range(i, i + width))
                item_ids |= ngram_index[tokens[i : i + width]]
        results[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
    return results


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string").coalesce(
        2
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 2, 5, 9]), max_size=200),
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 2, 3, 5, 9, 40]), min_size=1, max_size=4),
        min_size=1,
        max_size=8,
    ),
)
def test_fm_index_locates_all_occurrences(text, phrases):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )

    index = FMIndex(np.array(text, int))
    lengths = np.array([len(phrase) for phrase in phrases])
    for phrase, low, high in zip(
        phrases, *index.search(np.concatenate(phrases), np.cumsum(lengths), lengths)
    ):
        expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
        assert sorted(index.locate(np.arange(low, high))) == expected


def test_sample_contamination_matches_reference(spark, corpus_dir, texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    actual = collect_by_id(queries.benchmark_contamination(spark, corpus_dir))

    assert actual.keys() == texts.keys() and any(
        row["contaminated"] for row in actual.values()
    )
    for doc_id, (n_words, n_hit, item_ids) in find_contamination_reference(
        texts, items
    ).items():
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )


def test_small_shards_and_batches_handle_short_overlapping_and_edge_case_items(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_ITEMS_PER_READ", 2)
    item = words(30, 1)
    items = [
        (9, " ".join(item)),
        (10, " ".join(item[5:17])),
        (10, " ".join(item[5:17])),
        (2, "Zwölf Boxer"),
        (3, "q"),
    ]
    items += [(None, "nameless item"), (4, None), (5, "?!"), (6, "la " * 12)]
    edge_cases = [
        " ".join(item[:9]),
        " ".join(item[9:18]),
        "é, " + "--".join(item[3:20]).title(),
    ]
    edge_cases += [
        "ZWÖLF BOXER zwölf_BOXER!",
        "Q",
        None,
        "",
        "a nameless item",
        "la " * 500,
    ]
    texts = dict(
        enumerate([*edge_cases, *(generate_text(50, seed) for seed in range(9, 18))])
    )
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts.items()), benchmark(spark, items), shard_bytes=700
        )
    )

    metrics = {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in actual.items()
    }
    assert metrics == find_contamination_reference(texts, items) and actual[3][
        "hit_spans"
    ] == [{"start": 12, "end": 23}]
    assert actual[3]["decontaminated_text"] == f"ZWÖLF BOXER {REMOVAL_MARKER}!"
    cleaned = {doc_id: row["decontaminated_text"] for doc_id, row in actual.items()}
    assert all(
        n_hit == 0
        for _, n_hit, _ in find_contamination_reference(cleaned, items).values()
    )
    assert all(
        cleaned[doc_id] == texts[doc_id]
        for doc_id, row in actual.items()
        if not row["n_hit"]
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    items_df = with_conflicting_columns(benchmark(spark, [(1, "a b")]), "doc_id")
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "x a b")]), "n_hit", "item_id"
    )

    assert [
        (row["n_hit"], row["item_id"])
        for row in collect_rows(find_contamination(docs_df, items_df))
    ] == [(2, "mine")] * 3
    assert [
        row["n_hit"]
        for row in collect_rows(find_contamination(docs_df, items_df.limit(0)))
    ] == [0] * 3
    assert collect_rows(find_contamination(docs_df.limit(0), items_df)) == []
