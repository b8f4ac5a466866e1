"""Connected components of an edge list, using randomised contraction (Bögeholz et al., 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.tasks import to_python_list, make_row_batcher
from afterward.operators.joins import lookup
from afterward.sources.scratch import materialize_as_parquet

EDGE_SCHEMA = "doc_id bigint, other_id bigint"
COMPONENT_SCHEMA = "doc_id bigint, component_id bigint"
EDGES_PER_TASK = 500_000


class DisjointSets:
    """Union-find that uses the smallest member of each set as its root."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        while (parent := self.parents.setdefault(node, node)) != node:
            self.parents[node] = self.parents[parent]
            node = parent
        return node

    def union(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        self.parents[max_root] = min_root


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return a materialized mapping from each connected ``doc_id`` to ``component_id``, its smallest reachable id.

    While there are more than ``links_per_task`` edges, every node merges into the neighbour (or itself) with the
    smallest hash. Each round removes a constant fraction of the nodes, even on a long chain. The remaining graph is
    solved in one task. The first round merges only towards ``other_id``, so a star of edges to one node collapses at once.
    """
    edges = materialize_as_parquet(
        edges.select("doc_id", "other_id").filter("doc_id != other_id")
    )
    if edges.count() <= links_per_task:
        return materialize_as_parquet(_find_components_single_partition(edges))

    endpoints = F.array("doc_id", "other_id")
    neighbours = edges.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    ).withColumn("near", F.explode("ends"))
    is_reverse_edge = F.lit(depth == 0) & (F.col("near") == F.col("ends")[0])
    hub = F.min_by("near", F.struct(is_reverse_edge, F.xxhash64(F.lit(depth), "near")))
    node_hubs = neighbours.groupBy("node").agg(hub.alias("hub"))
    # Label each contracted node with its smallest member id, so the component's minimum id is preserved across rounds.
    min_ids = node_hubs.groupBy("hub").agg(F.min("node").alias("merged"))
    node_mapping = materialize_as_parquet(
        lookup(node_hubs, min_ids, "hub", "inner").select("node", "merged")
    )

    for endpoint_col in ("doc_id", "other_id"):
        mapped_edges = lookup(
            edges,
            node_mapping.withColumnRenamed("node", endpoint_col),
            endpoint_col,
            "inner",
        )
        edges = mapped_edges.withColumn(endpoint_col, F.col("merged")).drop("merged")
    contracted = edges.select(
        F.array_min(endpoints).alias("doc_id"), F.array_max(endpoints).alias("other_id")
    ).distinct()
    components = connected_components(
        contracted, links_per_task, depth + 1
    ).withColumnRenamed("doc_id", "merged")
    component_id = F.coalesce("component_id", "merged").alias("component_id")
    return materialize_as_parquet(
        lookup(node_mapping, components, "merged").select(
            F.col("node").alias("doc_id"), component_id
        )
    )


def _find_components_single_partition(edges: DataFrame) -> DataFrame:
    to_batches = make_row_batcher(COMPONENT_SCHEMA)

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union_find = DisjointSets()
        for batch in batches:
            for src, dst in zip(
                to_python_list(batch["doc_id"]), to_python_list(batch["other_id"])
            ):
                union_find.union(src, dst)
        return to_batches((node, union_find.find(node)) for node in union_find.parents)

    return edges.coalesce(1).mapInArrow(find_components, COMPONENT_SCHEMA)
