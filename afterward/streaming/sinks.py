"""Streaming sinks that tolerate restarts and batch replays.

Each query's checkpoint is stored under its output location to keep the two in sync. Set ``every`` to a trigger
interval such as '1 minute' to keep the query running; otherwise it processes all available data and stops.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from afterward.sources.store import VersionedTable
from afterward.sources.tables import create_small_dataframe

# Rows may arrive arbitrarily late, so state cannot be evicted. RocksDB keeps it on disk instead of the heap, and
# changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start the query, resuming from its checkpoint if one exists."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _apply_default_settings(spark, STATE_STORE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{location}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


def write_stream_to_table(
    table: VersionedTable,
    stream_df: DataFrame,
    every: str | None = None,
    changes: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> StreamingQuery:
    """Transform each micro-batch with ``changes`` and upsert the result, or append it if the table has no key.

    The batch ID serves as the high-water mark, so writes are idempotent when a batch is replayed after a restart.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            # Already committed, but the batch must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(
                changes(_rebind_to_session(table.spark, batch_df), batch_id), batch_id
            )

    writer = stream_df.writeStream.outputMode(
        "update" if table.key else "append"
    ).foreachBatch(write_batch)
    return start(table.spark, writer, table.location, every)


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind the batch to ``spark``, because a stateful stream's own session cannot optimize skewed joins."""
    return create_small_dataframe(spark, [], batch_df.schema.toDDL()).union(batch_df)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Queries retain their startup settings."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
