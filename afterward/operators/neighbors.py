"""Exact k-nearest-neighbour search without an all-pairs comparison.

A k-d tree partitions the points into cells of similar size. Each query first searches its own cell, which
bounds its search radius. It then searches only the other cells within that radius, and the results are
merged. Identical points are deduplicated beforehand, so a frequent point costs no more than a rare one.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterward.functions.arrays import to_list_array, to_matrix
from afterward.functions.draws import DEFAULT_SEED, random_hash, uniform
from afterward.operators.joins import lookup
from afterward.operators.kd_tree import KdTree, NeighborIndex
from afterward.session import register_module_by_value
from afterward.sources.scratch import checkpointed

register_module_by_value(__name__)

POINTS_PER_CELL = 200_000
# The tree is built from a sample of this many points per cell, which bounds the sample and tree sizes.
SAMPLE_PER_CELL = 32
# If the points exceed the capacity of this many cells, each cell is subdivided into tiles that fit in one task.
MAX_CELLS = 65_536
QUERY_BATCH_SIZE = 20_000
SEARCH_RESULT_SCHEMA = "cell int, tile int, id bigint, point array<double>, found array<struct<distance: double, id: bigint>>"


def find_nearest_neighbors(
    points: DataFrame,
    width: int,
    count: int,
    query_filter: Column | None = None,
    max_distance: float = math.inf,
) -> DataFrame:
    """Add ``neighbors``, the ids of the row's ``count`` nearest other rows by Euclidean distance, nearest first.

    ``points`` has a unique ``id`` and a ``point`` of ``width`` finite doubles. If ``query_filter`` is given, only
    matching rows are returned, though any row can be a neighbour. Neighbours beyond ``max_distance`` are excluded.
    """
    queries = points if query_filter is None else points.filter(query_filter)
    # Fetch one extra because each row is its own nearest neighbour. At most k duplicates of a point are ever needed.
    k = count + 1
    # The hash only speeds up the window's sort, which is slow on arrays.
    point_window = Window.partitionBy(F.xxhash64("point"), "point")
    duplicate_rank = F.row_number().over(
        point_window.orderBy(random_hash(DEFAULT_SEED, "copy", "id"), "id")
    )
    candidates = checkpointed(
        points.select("id", "point", duplicate_rank.alias("copy")).filter(
            F.col("copy") <= k
        )
    )
    max_radius_sq = F.lit(float(max_distance) ** 2)
    unique_queries = queries.groupBy("point").agg(
        F.min("id").alias("id"), max_radius_sq.alias("reach")
    )

    num_candidates = max(candidates.count(), 1)
    tree = _build_partition_tree(candidates, num_candidates, width, k)
    num_buckets = math.ceil(num_candidates / MAX_CELLS / POINTS_PER_CELL)

    @F.arrow_udf("int")
    def locate_cell(point: pa.Array) -> pa.Array:
        return pa.array(tree.locate(to_matrix(point, width)), pa.int32())

    @F.arrow_udf("array<int>")
    def find_cells_in_radius(point: pa.Array, radius_sq: pa.Array) -> pa.Array:
        query_idx, cell_ids = tree.leaves_within(
            to_matrix(point, width), radius_sq.to_numpy()
        )
        return to_list_array(
            cell_ids[np.argsort(query_idx)].astype(np.int32),
            np.bincount(query_idx, minlength=len(point)),
        )

    cell_candidates = checkpointed(
        candidates.select("id", "point", locate_cell("point").alias("cell"))
    )

    def search(cell_queries: DataFrame) -> DataFrame:
        num_partitions = int((tree.left < 0).sum()) * num_buckets**2
        combined = cell_queries.unionByName(cell_candidates, allowMissingColumns=True)
        tiles = (
            _assign_tiles(combined, num_buckets)
            .repartitionById(num_partitions, "tile")
            .groupBy("tile")
        )
        return tiles.applyInArrow(
            lambda tile: _search_cell(tile, width, k), SEARCH_RESULT_SCHEMA
        )

    own_cell_results = checkpointed(
        search(unique_queries.withColumn("cell", locate_cell("point")))
    )
    other_cells = F.array_remove(find_cells_in_radius("point", "reach"), F.col("cell"))
    # The results from any one candidate bucket of a query's cell give an upper bound on its search radius.
    first_bucket = own_cell_results.filter(F.col("tile") % num_buckets == 0)
    bounded_queries = first_bucket.withColumn(
        "reach", F.coalesce(F.get("found.distance", k - 1), max_radius_sq)
    )
    other_cell_queries = bounded_queries.select(
        "id", "point", "reach", F.explode(other_cells).alias("cell")
    )
    other_cell_results = search(other_cell_queries)

    # Merge each query's result lists from all the cells it searched.
    top_k_ids = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k)["id"]
    merged = (
        own_cell_results.union(other_cell_results.filter("size(found) > 0"))
        .groupBy("point")
        .agg(top_k_ids.alias("neighbors"))
    )
    neighbors_without_self = F.slice(F.array_remove("neighbors", F.col("id")), 1, count)
    return lookup(queries, merged, "point", "inner").withColumn(
        "neighbors", neighbors_without_self
    )


def _assign_tiles(df: DataFrame, num_buckets: int) -> DataFrame:
    """Hash each cell's queries and candidates into buckets, replicating rows into one ``tile`` per bucket pair."""
    bucket = F.pmod(F.xxhash64("id"), num_buckets)
    pair_index = F.when(
        F.isnull("reach"), F.col("other") * num_buckets + bucket
    ).otherwise(bucket * num_buckets + F.col("other"))
    replicated = df.withColumn("other", F.explode(F.lit(list(range(num_buckets)))))
    return replicated.withColumn(
        "tile", (F.col("cell") * num_buckets**2 + pair_index).cast("int")
    ).drop("other")


def _build_partition_tree(
    candidates: DataFrame, size: int, width: int, min_leaf_size: int
) -> KdTree:
    """Build a k-d tree with enough cells to use all cores, each with at least ``min_leaf_size`` points if available."""
    cell_count = min(
        max(
            size / POINTS_PER_CELL,
            candidates.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_CELLS,
    )
    sample = candidates.filter(
        uniform(DEFAULT_SEED, "cells", "id") < cell_count * SAMPLE_PER_CELL / size
    )
    return KdTree.build(
        to_matrix(sample.select("point").toArrow()["point"], width),
        SAMPLE_PER_CELL,
        min_leaf_size,
    )


def _search_cell(tile: pa.Table, width: int, count: int) -> pa.Table:
    """Find the nearest candidates (rows with a null ``reach``) for each query (rows with a non-null ``reach``)."""
    queries = tile.filter(tile["reach"].is_valid())
    candidates = tile.filter(tile["reach"].is_null()).sort_by("id")
    chunks = [] if len(candidates) else [[[]] * len(queries)]
    if len(queries) and len(candidates):
        index = NeighborIndex(to_matrix(candidates["point"], width), count)
        ids = candidates["id"].to_numpy()
        for batch in queries.combine_chunks().to_batches(QUERY_BATCH_SIZE):
            query_idx, candidate_idx, distances = index.search(
                to_matrix(batch["point"], width), batch["reach"].to_numpy()
            )
            pairs = pa.StructArray.from_arrays(
                [distances, ids[candidate_idx]], ["distance", "id"]
            )
            chunks.append(
                to_list_array(pairs, np.bincount(query_idx, minlength=len(batch)))
            )
    neighbors = pa.chunked_array(
        chunks, pa.list_(pa.struct({"distance": pa.float64(), "id": pa.int64()}))
    )
    return queries.select(["cell", "tile", "id", "point"]).append_column(
        "found", neighbors
    )
