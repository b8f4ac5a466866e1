"""Per-stay counts that can be updated incrementally from new rows.

All counts are additive, so old rows never need reprocessing. Records may arrive before their stay;
their counts are stored in a row with ``stays = 0`` until it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.columns import flag
from afterward.operators.joins import union_all
from afterward.operators.labels import STAY_LABEL
from afterward.operators.stay_features import is_abnormal, aggregate_by_stay
from afterward.sources.schemas import STAY_FOREIGN_KEYS
from afterward.sources.tables import Tables

# The count column that each source table's rows increment.
COUNT_COLUMN_BY_TABLE = {
    "admissions": "stays",
    "diagnoses": "diagnosis_count",
    "lab_results": "lab_test_count",
    "medications": "medication_count",
    "stay_procedures": "procedure_count",
    "readmissions": "entries",
}
COUNT_COLUMNS = (*COUNT_COLUMN_BY_TABLE.values(), "abnormal_lab_count")


def build_count_deltas(tables: Tables) -> DataFrame:
    """Map each source row to its ``admission_id``, ``created_date`` and count increments. Supports streaming."""

    def build_table_deltas(table_name: str) -> DataFrame:
        increments = [
            f"{int(column == COUNT_COLUMN_BY_TABLE[table_name])} AS {column}"
            for column in COUNT_COLUMN_BY_TABLE.values()
        ]
        abnormal = flag(is_abnormal()) if table_name == "lab_results" else F.lit(0)
        admission_id = F.col(STAY_FOREIGN_KEYS.get(table_name, "admission_id")).alias(
            "admission_id"
        )
        return tables[table_name].select(
            admission_id,
            "created_date",
            *map(F.expr, increments),
            abnormal.alias("abnormal_lab_count"),
        )

    return union_all(map(build_table_deltas, COUNT_COLUMN_BY_TABLE))


def aggregate_count_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the output of ``build_count_deltas`` per stay."""
    return aggregate_by_stay(
        deltas, *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def build_initial_counts(deltas: DataFrame, mark: int) -> DataFrame:
    """Build the rows for the initial load of the counts table."""
    return aggregate_count_deltas(deltas).withColumns(
        {"action": F.lit("kept"), "mark": F.lit(mark).cast("bigint")}
    )


def build_count_upserts(
    stored_counts: DataFrame, deltas: DataFrame, mark: int
) -> DataFrame:
    """Build the rows to upsert by adding ``deltas`` to the stored counts of the stays they affect."""
    previous_counts = stored_counts.select(
        "admission_id", F.struct(*COUNT_COLUMNS).alias("earlier")
    )
    affected_stays = aggregate_count_deltas(deltas).join(
        previous_counts, "admission_id", "left"
    )
    return affected_stays.select(
        "admission_id",
        *[
            (F.col(name) + F.zeroifnull(f"earlier.{name}")).alias(name)
            for name in COUNT_COLUMNS
        ],
        F.when(F.col("earlier.stays") > 0, "updated")
        .otherwise("inserted")
        .alias("action"),
        F.lit(mark).cast("bigint").alias("mark"),
    )


def get_current_counts(stored_counts: DataFrame, mark: int) -> DataFrame:
    """Return each known stay's counts and label, and the action applied by the merge up to watermark ``mark``."""
    return stored_counts.filter("stays > 0").select(
        "admission_id",
        "diagnosis_count",
        "lab_test_count",
        "abnormal_lab_count",
        "medication_count",
        "procedure_count",
        flag(F.col("entries") > 0).alias(STAY_LABEL),
        F.when(F.col("mark") == mark, F.col("action"))
        .otherwise("kept")
        .alias("last_action"),
    )
