"""Run the five cleaning stages in order and collect audit metrics for each."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from afterward.operators import cleaning
from afterward.operators.joins import union_all
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.tables import Tables, create_small_dataframe

# Short table names used in metric names.
TABLE_ALIASES = {"lab_results": "labs", "stay_procedures": "procedures"}

REPAIR_FUNCTIONS = {
    "patients": cleaning.repair_patients,
    "admissions": cleaning.repair_admissions,
    "lab_results": cleaning.repair_lab_results,
}


def clean_tables(tables: Tables) -> Tables:
    """Return the seven cleaned tables without persisting or auditing each stage."""
    repaired = {name: repair(tables[name]) for name, repair in REPAIR_FUNCTIONS.items()}
    updated_tables = {
        **tables,
        **_drop_audit_columns(
            repaired | cleaning.drop_duplicate_records(tables), tables
        ),
    }
    # Materialize once, since all six dependent outputs read the filtered stays.
    stays = materialize_as_parquet(cleaning.filter_stays_with_patient(updated_tables))
    return {
        **updated_tables,
        "admissions": stays,
        **cleaning.filter_records_by_stays(stays, updated_tables),
    }


def clean_and_audit(tables: Tables, store: Callable[..., Tables]) -> DataFrame:
    """Run the cleaning stages sequentially and return their audit metrics.

    ``store`` receives each stage's changed tables as keyword arguments and returns the persisted versions, which
    the next stage reads. Repair metrics are observed during the write and deletion metrics come from the row
    counts of the persisted files, so a stage scans each of its tables once.
    """
    tables, repair_counts, deletion_dfs = dict(tables), [], []

    def persist_stage(changed_tables: Tables) -> None:
        tables.update(store(**_drop_audit_columns(changed_tables, tables)))

    def run_repair_stage(
        operation: str,
        name: str,
        pre_metrics: Mapping[str, Column],
        **post_metrics: Column,
    ) -> None:
        pre_observation = Observation()
        post_observation = Observation()
        df = (
            _observe_metrics(tables[name], pre_observation, pre_metrics)
            if pre_metrics
            else tables[name]
        )
        persist_stage(
            {
                name: _observe_metrics(
                    REPAIR_FUNCTIONS[name](df), post_observation, post_metrics
                )
            }
        )
        observed = post_observation.get | (pre_observation.get if pre_metrics else {})
        repair_counts.extend(
            (operation, metric, observed.get(metric) or 0)
            for metric in (*pre_metrics, *post_metrics)
        )

    def run_deletion_stage(
        operation: str, reason: str, filtered_tables: Tables
    ) -> None:
        input_tables = dict(tables)
        persist_stage(filtered_tables)
        for name in filtered_tables:
            labels = (
                f"'{operation}' AS operation",
                f"'{reason}_{TABLE_ALIASES.get(name, name)}_removed' AS metric",
            )
            deletion_dfs.append(
                input_tables[name].selectExpr(*labels, "count(*) AS count")
            )
            deletion_dfs.append(tables[name].selectExpr(*labels, "-count(*) AS count"))

    issue_count = F.count_if("had_issue")
    implausible_count = F.count_if(cleaning.is_implausible_lab_value())
    repair_metrics = {
        "age_outliers_fixed": F.count_if("age_replaced"),
        "missing_values_fixed": F.sum("cells_filled"),
    }
    run_repair_stage(
        "patient_cleaning",
        "patients",
        {},
        patients_processed=issue_count,
        **repair_metrics,
    )
    repair_metrics = {
        "date_issues_fixed": F.count_if("dates_swapped"),
        "los_issues_fixed": issue_count,
    }
    run_repair_stage(
        "admission_cleaning",
        "admissions",
        {},
        admissions_processed=issue_count,
        **repair_metrics,
    )
    outlier_metrics = {
        "labs_processed": implausible_count,
        "outliers_removed": implausible_count,
    }
    run_repair_stage(
        "lab_cleaning",
        "lab_results",
        outlier_metrics,
        abnormal_flags_fixed=F.count_if("flag_fixed"),
    )
    run_deletion_stage(
        "duplicate_removal", "duplicate", cleaning.drop_duplicate_records(tables)
    )
    run_deletion_stage(
        "integrity_validation",
        "orphaned",
        {"admissions": cleaning.filter_stays_with_patient(tables)},
    )
    run_deletion_stage(
        "integrity_validation",
        "orphaned",
        cleaning.filter_records_by_stays(tables["admissions"], tables),
    )

    repairs_df = create_small_dataframe(
        tables["patients"].sparkSession,
        repair_counts,
        "operation string, metric string, count bigint",
    )
    return (
        union_all([repairs_df, *deletion_dfs])
        .groupBy("operation", "metric")
        .agg(F.sum("count").alias("count"))
    )


def _observe_metrics(
    df: DataFrame, observation: Observation, metrics: Mapping[str, Column]
) -> DataFrame:
    return df.observe(
        observation, *[agg_expr.alias(metric) for metric, agg_expr in metrics.items()]
    )


def _drop_audit_columns(changed_tables: Tables, tables: Tables) -> Tables:
    """Drop the audit columns that the cleaning operators added to the changed tables."""
    return {
        name: df.select(tables[name].columns) for name, df in changed_tables.items()
    }
