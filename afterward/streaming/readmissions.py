"""Streaming readmission detection for stays that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterward.operators.returns import (
    explode_by_period,
    recompute_readmissions,
    select_stays_for_recompute,
)
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.store import VersionedTable
from afterward.streaming.sinks import write_stream_to_table


def upsert_readmissions(
    admissions_df: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Keep each stay's first return in a table keyed by ``original_admission_id``.

    The stays seen so far are kept in a table of their own rather than in streaming state, where all stays of
    one patient would have to fit into one task. It is sorted by period, and a micro-batch reads only the periods
    next to its own stays, once.
    """
    history_table = VersionedTable(
        table.spark,
        f"{table.location}/stays_seen",
        order=("period", "patient_id", "admission_id"),
    )

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Materializing the batch provides size statistics, so Spark can broadcast it when it is small.
        new_stays_df = materialize_as_parquet(batch_df)
        history_table.add(explode_by_period(new_stays_df), batch_id)
        return recompute_readmissions(
            materialize_as_parquet(
                select_stays_for_recompute(new_stays_df, history_table.read())
            )
        )

    stays_df = admissions_df.select(
        "admission_id", "patient_id", "admission_date", "discharge_date"
    )
    return write_stream_to_table(
        table, stays_df.filter("patient_id IS NOT NULL"), every, compute_updates
    )
