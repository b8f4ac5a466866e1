"""Streaming queries over lab results. The source may deliver duplicates arbitrarily late."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterward.operators.cleaning import repair_lab_results
from afterward.operators.joins import lookup, prefilter_by_key_ranges
from afterward.operators.stay_features import summarize_labs
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.store import VersionedTable
from afterward.streaming.copies import deduplicate_stream
from afterward.streaming.sinks import write_stream_to_table

# IDs are assigned in insertion order, so the stays in a micro-batch fall into a few ID ranges of this size.
IDS_PER_BLOCK = 65_536


def append_clean_labs(
    labs_df: DataFrame,
    new_stays_df: DataFrame,
    load_admissions: Callable[[], DataFrame],
    table: VersionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Append each plausible lab result for a known stay exactly once, with its abnormal flag corrected.

    ``load_admissions`` returns all stays recorded so far; each micro-batch reads only the relevant ID ranges.
    Unmatched results are buffered in the ``waiting`` table and appended when their stay arrives in ``new_stays_df``.
    """
    pending_table = VersionedTable(
        table.spark, f"{table.location}/waiting", order=("admission_id", "lab_id")
    )

    def match_labs_to_stays(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df = materialize_as_parquet(batch_df)
        new_labs_df = batch_df.filter("lab_id IS NOT NULL")
        new_stay_ids_df = batch_df.filter("lab_id IS NULL").select("admission_id")
        stays_df = prefilter_by_key_ranges(
            load_admissions(), new_labs_df, "admission_id", IDS_PER_BLOCK
        ).select("admission_id")
        pending_table.add(
            lookup(new_labs_df, stays_df, "admission_id", "left_anti").withColumn(
                "batch", F.lit(batch_id)
            ),
            batch_id,
        )
        # Derive the output from the committed buffer, so a replay that sees more stays cannot emit a row twice.
        pending_df = pending_table.read()
        unmatched_ids_df = (
            pending_df.filter(F.col("batch") == batch_id)
            .select("admission_id")
            .distinct()
        )
        backlog_df = prefilter_by_key_ranges(
            pending_df.filter(F.col("batch") < batch_id),
            new_stay_ids_df,
            "admission_id",
            IDS_PER_BLOCK,
        )
        late_matches_df = lookup(
            backlog_df.drop("batch"), new_stay_ids_df, "admission_id", "left_semi"
        )
        return lookup(
            new_labs_df, unmatched_ids_df, "admission_id", "left_anti"
        ).unionByName(late_matches_df)

    deduped_df = deduplicate_stream(
        repair_lab_results(labs_df)
        .drop("flag_fixed")
        .filter("admission_id IS NOT NULL"),
        "lab_id",
    )
    labs_and_stays_df = deduped_df.unionByName(
        new_stays_df.select("admission_id"), allowMissingColumns=True
    )
    return write_stream_to_table(table, labs_and_stays_df, every, match_labs_to_stays)


def upsert_lab_features(
    labs_df: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Upsert per-stay lab features into a table keyed by ``admission_id``, writing only stays that changed."""
    projected_df = labs_df.select(
        "lab_id", "admission_id", "test_name", "test_value", "abnormal_flag"
    )
    deduped_df = deduplicate_stream(
        projected_df.filter("admission_id IS NOT NULL"), "lab_id"
    )
    return write_stream_to_table(table, summarize_labs(deduped_df), every)
