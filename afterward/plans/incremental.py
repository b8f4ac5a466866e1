"""Jobs that incrementally update output tables as new rows arrive.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. If ``every`` is set to a trigger interval
such as '1 minute', a streaming job keeps running instead of stopping once all available data is processed.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterward.functions.columns import holds
from afterward.learning import linear_models
from afterward.operators import stay_counts
from afterward.sources.store import Outputs, VersionedTable
from afterward.sources.tables import read_table, stream_table
from afterward.streaming import labs, readmissions, scoring
from afterward.streaming.sinks import write_stream_to_table


def stream_clean_labs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and validate incoming lab results, recompute their flags and append them to the cleaned table.

    A result that arrives before its stay is buffered until the stay arrives.
    """
    table = Outputs(spark, output_dir).table("lab_results")
    source_streams = [
        stream_table(spark, data_dir, name) for name in ("lab_results", "admissions")
    ]
    query = labs.append_clean_labs(
        *source_streams, lambda: read_table(spark, data_dir, "admissions"), table, every
    )
    return _await_and_read(query, table).drop("created_date")


def stream_lab_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each stay's lab features as its results arrive, so the features are ready at discharge."""
    table = Outputs(spark, output_dir).table("lab_features", key="admission_id")
    return _await_and_read(
        labs.upsert_lab_features(
            stream_table(spark, data_dir, "lab_results"), table, every
        ),
        table,
    )


def stream_readmissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the first readmission for each stay, handling out-of-order admissions.

    A late-arriving stay replaces the previously recorded readmission if it is an earlier readmission.
    """
    table = Outputs(spark, output_dir).table("returns", key="original_admission_id")
    query = readmissions.upsert_readmissions(
        stream_table(spark, data_dir, "admissions"), table, every
    )
    return _await_and_read(query, table)


def stream_daily_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = "full",
    every: str | None = None,
) -> DataFrame:
    """Maintain daily aggregates of scored form requests for early detection of data or model drift."""
    model = linear_models.load_model(
        read_table(spark, model_dir or data_dir, "model_weights"), model_name
    )
    table = Outputs(spark, output_dir).table("daily_risk", key="request_date")
    query = scoring.upsert_daily_risk(
        stream_table(spark, data_dir, "form_requests"), model, table, every
    )
    return _await_and_read(query, table)


def refresh_stay_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_load_cutoff: str = "2025-07-01",
) -> DataFrame:
    """Merge the rows that arrived since the last run into the per-stay counts table.

    Processed files are tracked per source table, so each row is counted exactly once regardless of its
    ``created_date`` or any lag between tables. The first run builds the table from rows whose ``created_date`` is
    null or before ``initial_load_cutoff`` (UTC), then merges the rest.
    """
    table = Outputs(spark, output_dir).table("stay_counts", key="admission_id")
    is_new = holds(
        F.col("created_date")
        >= datetime.fromisoformat(initial_load_cutoff).replace(tzinfo=UTC)
    )

    def build_batch_upserts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if not table.exists():
            table.replace(
                stay_counts.build_initial_counts(batch_df.filter(~is_new), mark=-1),
                mark=-1,
            )
        return stay_counts.build_count_upserts(
            table.read(),
            batch_df.filter(is_new) if batch_id == 0 else batch_df,
            batch_id,
        )

    # With no batch size limit, a single micro-batch reads all available files, so each run performs one merge.
    source_streams = {
        name: stream_table(spark, data_dir, name, None)
        for name in stay_counts.COUNT_COLUMN_BY_TABLE
    }
    query = write_stream_to_table(
        table,
        stay_counts.build_count_deltas(source_streams),
        changes=build_batch_upserts,
    )
    return stay_counts.get_current_counts(_await_and_read(query, table), table.mark())


def _await_and_read(query: StreamingQuery, table: VersionedTable) -> DataFrame:
    query.awaitTermination()
    return table.read()
