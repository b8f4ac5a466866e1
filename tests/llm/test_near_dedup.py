"""Tests that near-duplicate groups match the connected components of an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from afterward.llm import near_dedup, queries
from afterward.llm.components import EDGE_SCHEMA, connected_components
from afterward.llm.minhash import SimilarityConfig
from afterward.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from afterward.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
    words,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def group_duplicates_reference(texts: dict) -> dict[int, dict]:
    tokenized = {
        doc_id: tuple((text or "").encode().lower().split())
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {tokens[i : i + 5] for i in range(max(1, len(tokens) - 4))} - {()}
        for doc_id, tokens in tokenized.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), size in overlaps.items()
        if size and 4 * size >= 3 * (len(shingles[a]) + len(shingles[b]) - size)
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    }


@pytest.fixture(scope="module")
def tangle() -> dict[int, str]:
    """Build a corpus of edited copies above and below the Jaccard threshold, a long chain, borderline pairs and shared boilerplate."""
    rng = random.Random(0)
    original = words(120, 1)
    chain_words = words(500, 2)
    texts = [
        " ".join(word + "x" * (rng.random() < 0.035) for word in original)
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 10)]
    texts += [
        generate_text(count, seed)
        for seed in range(10, 30)
        for count in (84, 64 - seed % 2)
    ]
    texts += [
        f"{generate_text(60, 3)} {generate_text(20, seed)}" for seed in range(40, 70)
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        *[generate_text(30, 4)] * 40,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sample_groups_match_all_pairs_reference(spark, corpus_dir, texts):
    assert collect_by_id(
        queries.near_duplicates(spark, corpus_dir)
    ) == group_duplicates_reference(texts)


@pytest.mark.parametrize(
    "pooled_share", [near_dedup.POOLED_SHARE, 2], ids=["pooled", "list by list"]
)
def test_tiling_large_posting_lists_preserves_groups(
    spark, tangle, monkeypatch, pooled_share
):
    monkeypatch.setattr(near_dedup, "POOLED_SHARE", pooled_share)
    assert collect_by_id(
        near_duplicate_groups(documents(spark, tangle.items()), block_size=16)
    ) == group_duplicates_reference(tangle)


def test_tiled_comparison_alone_finds_all_groups(spark, tangle, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_links_to_heads",
        lambda probes, similarity: create_small_dataframe(spark, [], EDGE_SCHEMA),
    )
    assert collect_by_id(
        near_duplicate_groups(documents(spark, tangle.items()))
    ) == group_duplicates_reference(tangle)


def test_tile_replication_is_bounded_for_large_group_with_near_misses(
    spark, monkeypatch
):
    original = words(200, 1)
    tile_dfs = []
    build_tiles = near_dedup._tiles
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[0],
    )
    group = [
        " ".join(
            [*original[: doc_id % 200], f"edit{doc_id}", *original[doc_id % 200 :]]
        )
        for doc_id in range(1500)
    ]
    near_misses = [
        f"{generate_text(150, 1)} {generate_text(50, seed)}" for seed in range(10, 30)
    ]
    actual = collect_by_id(
        near_duplicate_groups(documents(spark, enumerate(group + near_misses)))
    )

    assert [actual[doc_id]["component_id"] for doc_id in range(1520)] == [
        0
    ] * 1500 + list(range(1500, 1520))
    assert 1500 <= tile_dfs[0].count() < 3 * 1500


def test_minhash_match_counts_follow_binomial_distribution():
    similarity = SimilarityConfig()
    for size in (8, 200, 3000):
        pairs = [
            similarity.sketches(
                [generate_text(size + 4, seed), generate_text(size * 3 // 4 + 4, seed)]
            )
            for seed in range(150)
        ]
        matches = np.array([np.isin(left[2], right[2]).sum() for left, right in pairs])
        assert matches.mean() == pytest.approx(
            96, abs=1.5
        ) and matches.std() == pytest.approx(24**0.5, rel=0.2)
    assert similarity.min_matches == 71


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(150)),
        *((500, leaf) for leaf in range(300, 360)),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(leaf, 700) for leaf in range(600, 800)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, EDGE_SCHEMA), links_per_task=30
    )
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    text = generate_text(80, 1)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, "a"),
        (3, "b"),
        (None, text),
        (4, None),
        (5, None),
        (6, " "),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "tokens"
    )
    actual = collect_rows(drop_near_duplicates(docs_df))

    assert sorted((row["doc_id"] or 0, row["text"]) for row in actual) == [
        (0, text),
        rows[0],
        rows[4],
        *rows[6:],
    ]
    assert all(
        row["kept"] == row["row"] == row["dotted.name"] == "mine" for row in actual
    )
