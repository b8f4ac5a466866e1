"""Derive hospital readmissions from stay records.

A stay's readmission depends only on the patient and the discharge date. Matching therefore uses an
event timeline with at most three rows per patient and day, which avoids a pairwise self-join of stays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterward.operators.joins import lookup, prefilter_by_key_ranges

READMISSION_WINDOW_DAYS = 30


def find_first_readmissions(
    stays: DataFrame, admissions: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Return one row per stay with a readmission 1 to ``window_days`` days after discharge.

    The readmission is the earliest other qualifying stay in ``admissions``; ties go to the smallest id.
    """
    candidates = lookup(
        stays,
        _find_next_admissions(stays, admissions, window_days),
        ["patient_id", "discharge_date"],
        "inner",
    )
    # If a stay's dates are reversed, the first admission after its discharge can be the stay itself.
    readmission = F.when(
        F.col("first.id") != F.col("admission_id"), F.col("first")
    ).otherwise(F.col("second"))
    return candidates.select(
        F.col("admission_id").alias("original_admission_id"),
        "patient_id",
        readmission["id"].alias("readmission_admission_id"),
        readmission["day"].alias("readmission_date"),
        F.datediff(readmission["day"], "discharge_date").alias("days_between"),
    ).filter(F.col("days_between") <= window_days)


def explode_by_period(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per distinct ``period`` of its admission and discharge dates.

    Periods are as long as the readmission window, so a readmission falls in the discharge period or the next.
    """
    periods = F.array_distinct(
        F.array_compact(
            F.array(_period_index("admission_date"), _period_index("discharge_date"))
        )
    )
    return stays.withColumn("period", F.explode(periods))


def select_stays_for_recompute(new_stays: DataFrame, history: DataFrame) -> DataFrame:
    """Select the ``history`` rows needed to recompute the readmissions that ``new_stays`` can change.

    ``history`` comes from ``explode_by_period`` and must already include ``new_stays``.
    ``affected`` flags the periods whose discharges need recomputing; the others only supply candidate readmissions.
    """
    affected_periods = F.array(
        _period_index("discharge_date"),
        _period_index("admission_date"),
        _period_index("admission_date") - 1,
    )
    periods = (
        new_stays.select(
            "patient_id", F.explode(F.array_compact(affected_periods)).alias("near")
        )
        .selectExpr(
            "patient_id", "stack(2, near, true, near + 1, false) AS (period, affected)"
        )
        .groupBy("patient_id", "period")
        .agg(F.max("affected").alias("affected"))
    )
    return lookup(
        prefilter_by_key_ranges(history, periods, "period"),
        periods,
        ["patient_id", "period"],
        "inner",
    )


def recompute_readmissions(stays: DataFrame) -> DataFrame:
    """Find the first readmissions of the affected discharges from ``select_stays_for_recompute``.

    A new stay can add or replace a readmission, but never deletes one.
    """
    discharges = stays.filter(
        F.col("affected") & (F.col("period") == _period_index("discharge_date"))
    )
    return find_first_readmissions(
        discharges, stays.filter(F.col("period") == _period_index("admission_date"))
    )


def build_readmission_chains(
    admissions: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Trace each stay with valid dates through its successive readmissions to the end of the chain.

    A patient's links, at most one per calendar day, are collected into an array and traversed there. This
    takes one shuffle for chains of any length, whereas iterative self-joins take one per doubling.
    """
    stays = admissions.filter(
        "patient_id IS NOT NULL AND admission_date <= discharge_date"
    )
    link = F.struct("discharge_date", "first.id", "first.leaves")
    chain_ends = (
        _find_next_admissions(stays, stays, window_days)
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_list(link)).alias("links"))
        .select("patient_id", F.inline(_resolve_chain_ends(F.col("links"))))
    )
    return lookup(stays, chain_ends, ["patient_id", "discharge_date"]).select(
        "admission_id",
        "patient_id",
        F.zeroifnull("steps").alias("returns_ahead"),
        F.coalesce("id", "admission_id").alias("last_admission_id"),
        F.datediff(F.coalesce("leaves", "discharge_date"), "admission_date").alias(
            "chain_days"
        ),
    )


def _period_index(date_column: str) -> Column:
    return F.floor(F.unix_date(date_column) / READMISSION_WINDOW_DAYS)


def _find_next_admissions(
    stays: DataFrame, admissions: DataFrame, window_days: int
) -> DataFrame:
    """Find the next two admissions per patient and discharge date, where the first is within ``window_days``."""
    admission_events = admissions.selectExpr(
        "patient_id",
        "admission_date AS day",
        "false AS is_discharge",
        "admission_id AS id",
        "discharge_date AS leaves",
    )
    discharge_events = stays.selectExpr(
        "patient_id", "discharge_date AS day", "true AS is_discharge"
    )
    # Spark also applies this row limit before the shuffle, so a day with many events does not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("patient_id", "day", "is_discharge").orderBy("id")
    )
    timeline = (
        admission_events.unionByName(discharge_events, allowMissingColumns=True)
        .filter("patient_id IS NOT NULL AND day IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place <= 2 AND (place = 1 OR NOT is_discharge)")
        .withColumn(
            "arrival", F.when(~F.col("is_discharge"), F.struct("id", "day", "leaves"))
        )
    )
    window_sql = (
        "IGNORE NULLS OVER (PARTITION BY patient_id ORDER BY day, is_discharge, id)"
    )
    return (
        timeline.selectExpr(
            "*",
            f"lead(arrival, 1) {window_sql} AS first",
            f"lead(arrival, 2) {window_sql} AS second",
        )
        .filter(F.col("is_discharge") & (F.datediff("first.day", "day") <= window_days))
        .select("patient_id", F.col("day").alias("discharge_date"), "first", "second")
    )


def _resolve_chain_ends(links: Column) -> Column:
    """Resolve each of a patient's date-sorted links to its chain's last stay and the ``steps`` to reach it.

    Binary search finds each link's successor. Pointer jumping then repeatedly replaces each successor
    with its own successor, which halves every chain per iteration.
    """
    bits = F.sequence(F.ceil(F.log2(F.size(links))).cast("int"), F.lit(0))

    def build_state(
        link: Column, next_index: Column, steps: Column, last_stay: Column
    ) -> Column:
        fields = {
            "discharge_date": link.discharge_date,
            "ahead": next_index,
            "steps": steps,
        }
        fields |= {"id": last_stay.id, "leaves": last_stay.leaves}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def init_state(link: Column) -> Column:
        def advance_search(index: Column, bit: Column) -> Column:
            candidate = index + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                F.get(links, candidate).discharge_date <= link.leaves, candidate
            ).otherwise(index)

        def keep_exact_match(index: Column) -> Column:
            return F.when(F.get(links, index).discharge_date == link.leaves, index)

        return build_state(
            link,
            F.aggregate(bits, F.lit(0), advance_search, keep_exact_match),
            F.lit(1),
            link,
        )

    def jump_pointers(states: Column, _: Column) -> Column:
        def merge_successor(link: Column) -> Column:
            successor = F.get(states, link.ahead)
            merged = build_state(
                link, successor.ahead, link.steps + successor.steps, successor
            )
            return F.when(link.ahead.isNull(), link).otherwise(merged)

        return F.transform(states, merge_successor)

    return F.aggregate(bits, F.transform(links, init_state), jump_pointers)
