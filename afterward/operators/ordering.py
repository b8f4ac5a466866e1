"""Running totals and row numbers over groups of any size.

A window function processes each group in a single task. This module range-partitions the rows instead,
sums each partition independently, and exchanges only the subtotals of groups at partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from afterward.session import get_shuffle_partitions
from afterward.sources.scratch import checkpointed


def with_range_partition_id(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Split the rows into similarly sized range partitions and add their id, ``_range``, increasing with ``order``.

    Partition boundaries are sampled and may change on recomputation, so use the result only once.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Without this, a window over the ranges would hash-partition them and assign several to the same task.
    return partitioned.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_range"
    )


def with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_so_far`` (the inclusive running total) and ``<name>_total`` (the group total) per measure.

    ``order`` must be unique within each group, and measures must not be null. The rows are eagerly
    checkpointed, so the result is safe to reuse.
    """
    partitioned = with_range_partition_id(rows, [*group_cols, *order])
    range_window = Window.partitionBy("_range", *group_cols).orderBy(*order)
    local_cols = {"_opens_group": F.row_number().over(range_window) == 1}
    for name, measure in measures.items():
        local_cols[f"{name}_so_far"] = F.sum(measure).over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        local_cols[f"{name}_total"] = F.sum(measure).over(
            _with_unbounded_frame(range_window)
        )
    local_totals = checkpointed(partitioned.withColumns(local_cols)).withColumn(
        "_group", F.struct(F.lit(0), *group_cols)
    )

    global_cols = {}
    for name in measures:
        global_cols[f"{name}_so_far"] = F.col(f"{name}_so_far") + F.zeroifnull(
            f"_carry.{name}_before"
        )
        global_cols[f"{name}_total"] = F.coalesce(
            f"_carry.{name}_total", f"{name}_total"
        )
    # Safe to broadcast: at most two offset rows per shuffle partition, regardless of row or group count.
    with_offsets = local_totals.join(
        F.broadcast(_compute_range_offsets(local_totals, list(measures))),
        ["_range", "_group"],
        "left",
    )
    return with_offsets.withColumns(global_cols).drop(
        "_range", "_group", "_opens_group", "_carry"
    )


def with_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row number within each group, in the given order."""
    with_counts = with_running_totals(rows, order, {"_rows": F.lit(1)}, group_cols)
    return with_counts.withColumn(name, F.col("_rows_so_far") - 1).drop(
        "_rows_so_far", "_rows_total"
    )


def _compute_range_offsets(
    local_totals: DataFrame, measure_names: Sequence[str]
) -> DataFrame:
    """For each partition's first and last group, sum the measures over preceding partitions and over all partitions."""
    subtotal = F.struct("_group", *[f"{name}_total" for name in measure_names])
    boundary_groups = (
        local_totals.filter("_opens_group")
        .groupBy("_range")
        .agg(
            F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias(
                "subtotals"
            )
        )
        .select("_range", F.inline("subtotals"))
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        F.sum(f"{name}_total").over(frame).alias(f"{name}_{suffix}")
        for name in measure_names
        for suffix, frame in (
            ("before", preceding_window),
            ("total", _with_unbounded_frame(group_window)),
        )
    ]
    return boundary_groups.select(
        "_range", "_group", F.struct(*offset_cols).alias("_carry")
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
