"""Near-duplicate detection using an inverted-index join on MinHash coordinates.

1. Treat texts with equal shingle sets as exact duplicates, and pass only one of them to the later steps.
2. Index each document under every (coordinate, value) token of its signature, and count each posting list.
3. Apply a prefix filter: with tokens ordered rarest first, two documents that share ``min_matches`` tokens must share
   one in the first ``coordinates - min_matches + 1`` of each. Boilerplate sorts last and is not used as a join key.
4. Compare each document with the head of its prefix posting lists. This connects a large group in linear work.
5. Merge posting lists that still span several components, in tiles of bounded size. Skip pairs that are already
   connected, share a rarer token, or can no longer reach ``min_matches``. A group that dominates many posting
   lists is compared with all their other members at once.

Every edge is verified against the full shingle sets. Step 4 is only an optimization; step 5 covers all remaining
pairs, and a tile emits a pair only if it connects two components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.components import EDGE_SCHEMA, DisjointSets, connected_components
from afterward.llm.ids import build_id_filter, deduplicate_by_id
from afterward.llm.minhash import SKETCH_SCHEMA, ShingleSets, SimilarityConfig
from afterward.llm.tasks import annotate, to_python_list, iter_slices, sanitize_text
from afterward.operators.joins import lookup
from afterward.sources.scratch import materialize_as_parquet

# A tile pairs two blocks of one posting list. Each text adds ``ceil(bytes / BYTES_PER_PLACE)`` to its block's size.
BLOCK_SIZE = 512
BYTES_PER_PLACE = 8192
TILE_KEYS = ("token", "host", "probing", "probed")
# A posting list containing at least this fraction of a component is treated as containing all of it.
POOLED_SHARE = 1 / 64
LISTS_PER_STEP = 32


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each document.

    Words are split on ASCII whitespace, and ASCII case is ignored. Null texts and texts without words never match.
    For duplicate ids, the text that sorts last is used; rows with a null id are dropped. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity, block_size
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group and all rows with a null id, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = materialize_as_parquet(
        _find_duplicate_groups(docs, similarity, BLOCK_SIZE)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(build_id_filter(duplicate_ids), "doc_id", "left_anti")


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketches = materialize_as_parquet(
        annotate(texts, SKETCH_SCHEMA, similarity.sketches).drop("text")
    )
    exact_duplicates = materialize_as_parquet(_find_exact_duplicates(sketches))
    shared_tokens = materialize_as_parquet(
        _find_shared_tokens(
            sketches.join(build_id_filter(exact_duplicates), "doc_id", "left_anti"),
            similarity,
        )
    )
    candidate_texts = texts.join(
        build_id_filter(shared_tokens), "doc_id", "left_semi"
    ).withColumn("text", sanitize_text())
    size_units = F.ceil(F.octet_length("text") / BYTES_PER_PLACE)
    probes = materialize_as_parquet(
        shared_tokens.join(candidate_texts, "doc_id").withColumn("places", size_units)
    )

    clustered_probes = _with_component(
        probes, connected_components(_links_to_heads(probes, similarity))
    )
    tiles = _tiles(
        materialize_as_parquet(_build_buckets(clustered_probes, similarity)), block_size
    )
    tile_groups = lookup(
        tiles, probes.select("doc_id", "tokens", "text"), "doc_id", "inner"
    ).groupBy(*TILE_KEYS)
    merged_components = connected_components(
        tile_groups.applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity), EDGE_SCHEMA
        )
    )
    probe_components = _update_component_ids(
        clustered_probes.select("doc_id", "component_id"), merged_components
    )
    groups = _with_component(
        sketches.select("doc_id", "n_shingles"),
        probe_components.union(
            _update_component_ids(exact_duplicates, probe_components)
        ),
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _with_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    return docs.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _update_component_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Remap each member's ``component_id`` through ``components``, leaving unmatched ids unchanged."""
    remapped = lookup(
        members, components.toDF("component_id", "joined"), "component_id"
    )
    return remapped.select(
        "doc_id", F.coalesce("joined", "component_id").alias("component_id")
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a lower id, using the lowest such id as ``component_id``."""
    digests = sketches.select("doc_id", "set_digest")
    digest_groups = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("holders")
    )
    duplicates = lookup(
        digests, digest_groups.filter("holders > 1"), "set_digest", "inner"
    )
    return duplicates.filter("doc_id != component_id").select("doc_id", "component_id")


def _find_shared_tokens(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return shared ``tokens`` (rarest first) and their total frequency (``weight``) for documents with enough to match.

    A token unique to one document cannot collide, so dropping it shortens the prefix without affecting recall.
    """
    postings = sketches.select("doc_id", F.explode("signature").alias("token"))
    token_counts = (
        postings.groupBy("token").agg(F.count("*").alias("length")).filter("length > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "token")))["token"]
    return (
        lookup(postings, token_counts, "token", "inner")
        .groupBy("doc_id")
        .agg(rarest_first.alias("tokens"), F.sum("length").alias("weight"))
        .filter(F.size("tokens") >= similarity.min_matches)
    )


def _build_prefix_postings(
    probes: DataFrame, similarity: SimilarityConfig, *columns: str
) -> DataFrame:
    prefix = F.slice("tokens", 1, F.size("tokens") - similarity.min_matches + 1)
    return probes.select("doc_id", *columns, F.explode(prefix).alias("token"))


def _links_to_heads(probes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return at most one verified edge per document, to the most frequent head among its posting lists.

    The head of a posting list is its member with the most collisions overall, the most representative text of its group.
    """

    @F.arrow_udf("boolean")
    def is_near_duplicate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, other_texts in batches:
            for row_slice in iter_slices(texts):
                text_columns = (
                    to_python_list(column[row_slice]) for column in (texts, other_texts)
                )
                yield pa.array(list(map(similarity.holds, *text_columns)), pa.bool_())

    postings = _build_prefix_postings(probes, similarity, "weight")
    heads = postings.groupBy("token").agg(
        F.max(F.struct("weight", "doc_id"))["doc_id"].alias("other_id")
    )
    doc_heads = lookup(
        postings.select("doc_id", "token"), heads, "token", "inner"
    ).filter("doc_id != other_id")
    pairs = (
        doc_heads.groupBy("doc_id")
        .agg(F.mode("other_id", deterministic=True).alias("other_id"))
        .join(probes, "doc_id")
    )
    other_docs = probes.selectExpr(
        "doc_id AS other_id", "tokens AS other_tokens", "text AS other_text"
    )
    n_matches = F.size(F.array_intersect("tokens", "other_tokens"))
    candidates = lookup(pairs, other_docs, "other_id", "inner").filter(
        n_matches >= similarity.min_matches
    )
    return candidates.filter(
        is_near_duplicate.asNondeterministic()("text", "other_text")
    )


def _build_buckets(probes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket the members of prefix posting lists that span several components by ``token`` and ``host``.

    ``host`` is the largest component in a posting list. Lists containing at least ``POOLED_SHARE`` of the same host
    overlap heavily, so they are pooled into one bucket with a null token.
    """
    members = probes.select("doc_id", "component_id", "places")
    postings = _build_prefix_postings(probes, similarity, "component_id", "places")
    largest = F.max(F.struct("count", "component_id"))
    token_stats = (
        postings.groupBy("token", "component_id")
        .count()
        .groupBy("token")
        .agg(
            largest["component_id"].alias("host"),
            largest["count"].alias("hosted"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    token_stats = lookup(
        token_stats,
        members.groupBy(F.col("component_id").alias("host")).count(),
        "host",
        "inner",
    )
    token_stats = materialize_as_parquet(
        token_stats.withColumn(
            "pooled", F.col("hosted") >= POOLED_SHARE * F.col("count")
        )
    )

    is_pooled = F.col("pooled")
    bucket_members = (
        lookup(postings, token_stats, "token", "inner")
        .filter(~is_pooled | (F.col("component_id") != F.col("host")))
        .select(
            *members.columns, "host", F.when(~is_pooled, F.col("token")).alias("token")
        )
    )
    pooled_hosts = token_stats.filter(is_pooled).select("host").distinct()
    host_members = lookup(
        members.withColumn("host", F.col("component_id")),
        pooled_hosts,
        "host",
        "left_semi",
    )
    return bucket_members.distinct().unionByName(host_members, allowMissingColumns=True)


def _tiles(buckets: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate them to tiles that cover all its unconnected pairs.

    Non-host members fill the first blocks and host members the rest. Host blocks need no comparison with each other.
    """
    in_host = F.col("component_id") == F.col("host")
    block_counts = buckets.groupBy("token", "host").agg(
        F.ceil(F.sum(F.when(~in_host, F.col("places"))) / block_size).alias("early"),
        F.ceil(F.sum(F.when(in_host, F.col("places"))) / block_size).alias("late"),
    )
    n_other_blocks = F.col("early")
    n_host_blocks = F.col("late")
    doc_hash = F.xxhash64("doc_id")
    assignments = lookup(
        buckets, block_counts, ["token", "host"], "inner", match_null=True
    ).select(
        *("doc_id", "component_id", "token", "host"),
        F.when(in_host, n_other_blocks + F.pmod(doc_hash, n_host_blocks))
        .otherwise(F.pmod(doc_hash, n_other_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_host, n_other_blocks).otherwise(
                    n_other_blocks + n_host_blocks
                )
                - 1,
            )
        ).alias("met"),
    )
    return assignments.withColumns(
        {"probing": F.least("block", "met"), "probed": F.greatest("block", "met")}
    ).drop("met")


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the edges of a spanning forest over the components connected by the tile's verified pairs."""
    candidates = dict(_iter_candidates(tile, similarity.min_matches))
    union_find = DisjointSets()
    edges = []
    if candidates:
        row_indices = np.unique(
            np.concatenate([list(candidates), *candidates.values()])
        )
        shingle_sets = ShingleSets(
            similarity, to_python_list(tile["text"].take(row_indices))
        )
        components = tile["component_id"].to_numpy()[row_indices]
        for probe, candidate_rows in candidates.items():
            probe = np.searchsorted(row_indices, probe)
            candidate_rows = np.searchsorted(row_indices, candidate_rows)
            src = int(components[probe])
            for dst in set(
                components[shingle_sets.near_copies(probe, candidate_rows)].tolist()
            ):
                if union_find.find(src) != union_find.find(dst):
                    union_find.union(src, dst)
                    edges.append((src, dst))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"doc_id": endpoints[:, 0], "other_id": endpoints[:, 1]})


def _iter_candidates(
    tile: pa.Table, min_matches: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of the probing block with their candidates in the probed block sharing at least ``min_matches`` tokens."""
    token, _, probing_block, probed_block = (
        tile[name][0].as_py() for name in TILE_KEYS
    )
    components = tile["component_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    tokens = tile["tokens"].combine_chunks()
    offsets = np.concatenate(([0], np.cumsum(tokens.value_lengths().to_numpy())))
    unique_tokens, token_ids = np.unique(
        tokens.flatten().to_numpy(), return_inverse=True
    )
    posting_matrix = np.zeros((len(unique_tokens), len(tile)), bool)
    posting_matrix[token_ids, np.repeat(np.arange(len(tile)), np.diff(offsets))] = True

    for probe in np.flatnonzero(blocks == probing_block):
        probe_tokens = token_ids[offsets[probe] : offsets[probe + 1]]
        pos = (
            0 if token is None else int((unique_tokens[probe_tokens] == token).argmax())
        )
        in_other_component = (
            components > components[probe]
            if probing_block == probed_block
            else components != components[probe]
        )
        candidates = np.flatnonzero(
            in_other_component
            & (blocks == probed_block)
            & ~posting_matrix[probe_tokens[:pos]].any(axis=0)
        )
        n_matches = np.zeros(len(candidates), np.int64)
        while len(candidates) and pos < len(probe_tokens):
            n_matches += posting_matrix[probe_tokens[pos : pos + LISTS_PER_STEP]][
                :, candidates
            ].sum(axis=0)
            pos = min(len(probe_tokens), pos + LISTS_PER_STEP)
            can_match = n_matches + len(probe_tokens) - pos >= min_matches
            candidates = candidates[can_match]
            n_matches = n_matches[can_match]
        if len(candidates):
            yield probe, candidates
