"""Jobs that ingest raw files into typed tables."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.operators import cohort, constraints
from afterward.session import run_concurrently
from afterward.sources import files
from afterward.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv, write_csv
from afterward.sources.schemas import HOSPITAL_SCHEMAS, SCHEMAS
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.store import Outputs
from afterward.sources.tables import read_table, read_tables, create_small_dataframe

logger = logging.getLogger(__name__)

# CSV extracts that feature studies try, in priority order, before falling back to raw_encounters.
STUDY_EXTRACTS = ("engineered_features.csv", "cleaned_data.csv")

LOAD_COUNTS_SCHEMA = "table_name string, rows_read bigint, rows_repeated bigint, rows_rejected bigint, rows_loaded bigint"


def export_hospital_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the seven hospital tables as CSV, excluding ``created_date``, and return the output paths."""
    outputs = Outputs(spark, output_dir)
    tables = read_tables(spark, data_dir)
    write_tasks = [
        partial(
            write_csv, tables[name].drop("created_date"), outputs.path(f"{name}.csv")
        )
        for name in tables
    ]
    return create_small_dataframe(
        spark,
        zip(tables, run_concurrently(spark, write_tasks)),
        "table_name string, folder string",
    )


def load_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load the seven ``<table>.csv`` files or directories into typed tables and return load counts per table.

    Exact duplicates are dropped. Rows that violate a constraint or do not match the declared types are written to
    ``quarantine/<table>`` along with the violated rules. Each table is replaced atomically.
    Set ``multi_line`` if values contain line breaks; this makes the files non-splittable.
    """
    outputs = Outputs(spark, output_dir)
    defaults = {"created_date": datetime.now(UTC), "primary_diagnosis": False}

    def load_table(name: str) -> tuple:
        schema = HOSPITAL_SCHEMAS[name]
        path = f"{data_dir}/{name}.csv"
        raw = read_csv(
            spark,
            path,
            schema,
            keep_empty_text=True,
            keep_unparsed=True,
            multi_line=multi_line,
        )
        typed = constraints.conform_to_schema(
            raw, {**schema, CORRUPT_RECORD_COLUMN: "string"}, defaults
        )
        violations = constraints.broken_rules(
            name, {(CORRUPT_RECORD_COLUMN, "type"): F.isnotnull(CORRUPT_RECORD_COLUMN)}
        )
        deduplicated = materialize_as_parquet(
            typed.groupBy(typed.columns).count().withColumn("broken_rules", violations)
        )

        is_valid = F.size("broken_rules") == 0
        rejected = outputs.table(f"quarantine/{name}").replace(
            deduplicated.filter(~is_valid).drop("count")
        )
        loaded = outputs.table(name).replace(
            deduplicated.filter(is_valid).select(*schema)
        )
        read_count, distinct_count = deduplicated.selectExpr(
            "zeroifnull(sum(count))", "count(*)"
        ).first()
        return (
            name,
            read_count,
            read_count - distinct_count,
            rejected.count(),
            loaded.count(),
        )

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, [partial(load_table, name) for name in HOSPITAL_SCHEMAS]
        ),
        LOAD_COUNTS_SCHEMA,
    )


def load_hospital_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the raw hospital tables through CSV into validated, typed tables.

    Runs ``export_hospital_tables`` followed by ``load_csv_delivery``, whose counts account for every row.
    """
    outputs = Outputs(spark, output_dir)
    export_hospital_tables(spark, data_dir, outputs.path("delivery"))
    return load_csv_delivery(spark, outputs.path("delivery"), outputs.location)


def load_encounter_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored encounters table and return it as read back from storage.

    Training requires the expected schema and one row per patient, so input that fails either check is rejected
    before anything is written.
    """
    encounters = spark.read.parquet(f"{data_dir}/encounters.parquet")
    constraints.validate_schema(encounters, SCHEMAS["encounters"])
    constraints.validate_unique_key(encounters, "patient_id")
    return (
        Outputs(spark, output_dir)
        .table("encounters")
        .replace(encounters.select(*SCHEMAS["encounters"]))
    )


def load_study_data(
    spark: SparkSession,
    data_dir: str,
    extract_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load labelled visits from the first source that exists: engineered CSV, cleaned CSV or ``raw_encounters``.

    Extracts are read from ``extract_dir``, which defaults to ``data_dir``. Missing extracts are skipped; unreadable
    ones raise an error. The selected source is logged. Set ``multi_line`` if values contain line breaks.
    """
    for extract in STUDY_EXTRACTS:
        path = f"{extract_dir or data_dir}/{extract}"
        if files.exists(spark, path):
            logger.info("reading the study data from %s", path)
            visits = read_csv(
                spark, path, SCHEMAS["raw_encounters"], multi_line=multi_line
            )
            return cohort.with_cohort_label(visits, cohort.POSITIVE_EXTRACT_OUTCOMES)
    logger.info("reading the study data from the table raw_encounters in %s", data_dir)
    return cohort.select_cohort(read_table(spark, data_dir, "raw_encounters"))


def csv_fallback_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``raw_encounters`` as the cleaned-data extract and read it back with ``load_study_data``.

    An extract preserves all visits and column names, and only the outcome '<30' counts as a readmission.
    """
    outputs = Outputs(spark, output_dir)
    write_csv(
        read_table(spark, data_dir, "raw_encounters"), outputs.path("cleaned_data.csv")
    )
    return load_study_data(spark, data_dir, outputs.location)
