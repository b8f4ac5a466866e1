"""Deduplication for streaming sources that may redeliver rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream on the non-null ``key``, no matter how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state. To limit skew,
    each Arrow batch is deduplicated first, which shrinks a hot key up to 10,000-fold before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
