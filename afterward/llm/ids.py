"""Filter and deduplicate documents by id while avoiding shuffles of their text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.sources.scratch import materialize_as_parquet

# About 100 MB as a hash table.
MAX_BROADCAST_IDS = 4_000_000


def build_id_filter(materialized: DataFrame) -> DataFrame:
    """Select ``doc_id`` from a materialized DataFrame for a semi or anti join, broadcasting it if its count is small."""
    ids = materialized.select("doc_id")
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Only the id column is read unless there are duplicates.
    """
    duplicate_ids = (
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    id_filter = build_id_filter(materialize_as_parquet(duplicate_ids))
    duplicates = docs.join(id_filter, "doc_id", "left_semi").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    )
    return docs.join(id_filter, "doc_id", "left_anti").union(
        deduplicated.select("row.*")
    )
