"""Exact-size dataset splits and folds that are independent of row order and partitioning.

No global sort is needed. One scan counts rows per coarse bucket of the sort key, and a second ranks only the
buckets that contain a split boundary. Each row is then assigned by comparing it with the few boundary keys.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterward.functions.draws import DEFAULT_SEED, random_hash
from afterward.operators.ordering import with_row_number

# Maps row counts per stratum to split sizes per stratum. The last split is omitted and takes the remainder.
type PartSizes = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]

# SQL predicates that select the splits.
TRAIN = "split = 'train'"
TEST = "split = 'test'"
HELD_OUT = "split != 'train'"

RANDOM_BUCKET_BITS = 10
# Buckets up to this size are ranked by one task; larger ones are ranked in ranges.
MAX_ROWS_PER_TASK = 10_000
NULL_DATE_SORT_KEY = 2**31


def with_temporal_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = 0.2,
    validation_share: float = 0.2,
) -> DataFrame:
    """Add ``split``: the latest admissions are 'test', those before them 'validation', the rest 'train'.

    Null admission dates sort last, and the integer ``keys`` break ties.
    """

    def get_split_sizes(counts: Mapping[int, int]) -> Mapping[int, Sequence[int]]:
        total = sum(counts.values())
        test_size, validation_size = (
            math.floor(total * _to_fraction(share))
            for share in (test_share, validation_share)
        )
        return {0: [total - validation_size - test_size, validation_size]}

    if _to_fraction(test_share) + _to_fraction(validation_share) > 1:
        raise ValueError("the test and validation shares add up to more than 1")
    epoch_day = F.coalesce(
        F.unix_date("admission_date").cast("bigint"), F.lit(NULL_DATE_SORT_KEY)
    )
    indexed = _with_split_index(
        rows, "split", F.lit(0), [epoch_day, *map(F.zeroifnull, keys)], get_split_sizes
    )
    return indexed.withColumn(
        "split", F.get(F.lit(["train", "validation", "test"]), "split")
    )


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str,
    test_share: float = 0.2,
    validation_share: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, assigning 'test' to a stratified random sample of ``ceil(n * test_share)`` rows.

    The 'validation' rows are sampled the same way using ``validation_share``. The remaining rows are 'train'.
    """

    def get_split_sizes(counts: Mapping[int, int]) -> Mapping[int, Sequence[int]]:
        test_sizes, validation_sizes = (
            _allocate_stratum_quotas(counts, _to_fraction(share))
            for share in (test_share, validation_share)
        )
        return {
            stratum: [test_sizes[stratum], validation_sizes[stratum]]
            for stratum in counts
        }

    indexed = with_stratified_split(rows, "split", key, label, get_split_sizes, seed)
    return indexed.withColumn(
        "split", F.get(F.lit(["test", "validation", "train"]), "split")
    )


def with_stratified_folds(
    rows: DataFrame, key: str, label: str, folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``fold`` from 0 to ``folds - 1``. Within a class, fold sizes differ by at most one."""

    def get_fold_sizes(counts: Mapping[int, int]) -> Mapping[int, Sequence[int]]:
        return {
            stratum: [(count + fold) // folds for fold in range(folds - 1)]
            for stratum, count in counts.items()
        }

    return with_stratified_split(rows, "fold", key, label, get_fold_sizes, seed)


def with_stratified_split(
    rows: DataFrame, name: str, key: str, label: str, get_sizes: PartSizes, seed: int
) -> DataFrame:
    """Randomly divide each class into splits sized by ``get_sizes`` and add the split index as column ``name``."""
    row_hash = random_hash(seed, name, key)
    return _with_split_index(
        rows,
        name,
        F.col(label),
        [F.shiftright(row_hash, 64 - RANDOM_BUCKET_BITS), row_hash, F.col(key)],
        get_sizes,
    )


def build_split_report(rows: DataFrame, label: str) -> DataFrame:
    """Summarize each temporal ``split``: row count, positive rate, first and last stay, and date range."""
    daily_stats = rows.groupBy("split", "admission_date").agg(
        F.count("*").alias("rows"),
        F.sum(label).alias("hits"),
        F.min("admission_id").alias("first_id"),
        F.max("admission_id").alias("last_id"),
    )
    date_nulls_last = F.struct(F.isnull("admission_date"), "admission_date")
    return daily_stats.groupBy("split").agg(
        F.sum("rows").alias("row_count"),
        F.sum("hits").alias("positives"),
        (F.sum("hits") / F.sum("rows")).alias("positive_rate"),
        F.min_by("first_id", date_nulls_last).alias("first_admission_id"),
        F.max_by("last_id", date_nulls_last).alias("last_admission_id"),
        F.min("admission_date").alias("first_date"),
        F.max("admission_date").alias("last_date"),
    )


def _with_split_index(
    rows: DataFrame,
    name: str,
    stratum: Column,
    order: Sequence[Column],
    get_sizes: PartSizes,
) -> DataFrame:
    """Add the split index as column ``name``: the number of split boundaries at or before each row.

    ``order`` holds non-null integer columns that together uniquely identify a row. The first is the bucket
    and must have bounded cardinality, such as calendar days or the leading bits of a hash.
    """
    key = ["_bucket", *(f"_key{index}" for index in range(1, len(order)))]
    keyed = rows.withColumns({"_stratum": stratum, **dict(zip(key, order))})
    stratum_cases = [
        F.when(
            F.col("_stratum") == value,
            F.expr(_build_binary_search_sql(key, boundaries)),
        )
        for value, boundaries in _find_boundary_keys(
            keyed.select("_stratum", *key), key, get_sizes
        ).items()
    ]
    return keyed.withColumn(name, F.coalesce(*stratum_cases, F.lit(0))).drop(
        "_stratum", *key
    )


def _find_boundary_keys(
    keyed: DataFrame, key: Sequence[str], get_sizes: PartSizes
) -> dict[int, list[list[int]]]:
    """Return the sort key of the first row after each split boundary, per stratum."""
    group_columns = ["_stratum", "_bucket"]
    histograms = defaultdict(dict)
    for stratum, bucket, count in sorted(
        keyed.groupBy(group_columns).count().collect()
    ):
        histograms[stratum][bucket] = count
    split_sizes = get_sizes(
        {stratum: sum(histogram.values()) for stratum, histogram in histograms.items()}
    )

    locations = []
    for stratum, histogram in histograms.items():
        buckets = list(histogram)
        offsets = [0, *accumulate(histogram.values())]
        for rank in accumulate(split_sizes[stratum]):
            if rank < offsets[-1]:
                index = bisect_right(offsets, rank) - 1
                locations.append((stratum, buckets[index], rank - offsets[index]))
    if not locations:
        return {}

    boundary_buckets = keyed.filter(
        F.col("_bucket").isin({bucket for _, bucket, _ in locations})
    )
    if (
        max(max(histogram.values()) for histogram in histograms.values())
        <= MAX_ROWS_PER_TASK
    ):
        position = (
            F.row_number().over(Window.partitionBy(group_columns).orderBy(*key[1:])) - 1
        )
        ranked = boundary_buckets.withColumn("position", position)
    else:
        ranked = with_row_number(boundary_buckets, key[1:], group_columns)
    candidates = ranked.filter(
        F.col("position").isin({position for _, _, position in locations})
    ).collect()
    key_by_location = {
        (row["_stratum"], row["_bucket"], row.position): [row[name] for name in key]
        for row in candidates
    }

    boundaries = defaultdict(list)
    for location in locations:
        boundaries[location[0]].append(key_by_location[location])
    return boundaries


def _build_binary_search_sql(
    key: Sequence[str], boundaries: Sequence[Sequence[int]], offset: int = 0
) -> str:
    """Build a SQL binary search that counts the ascending ``boundaries`` less than or equal to the row's key."""
    if not boundaries:
        return str(offset)
    middle = len(boundaries) // 2
    condition = "true"
    for column, value in reversed(list(zip(key, boundaries[middle]))):
        condition = f"{column} >= {value}L AND ({column} > {value}L OR {condition})"
    upper_half_sql = _build_binary_search_sql(
        key, boundaries[middle + 1 :], offset + middle + 1
    )
    return f"if({condition}, {upper_half_sql}, {_build_binary_search_sql(key, boundaries[:middle], offset)})"


def _allocate_stratum_quotas(
    counts: Mapping[int, int], share: Fraction
) -> dict[int, int]:
    """Allocate ``ceil(share * n)`` rows across the strata using the largest remainder method."""
    quotas = {stratum: math.floor(count * share) for stratum, count in counts.items()}
    unallocated = math.ceil(sum(counts.values()) * share) - sum(quotas.values())
    for stratum in sorted(
        counts, key=lambda stratum: (-(counts[stratum] * share % 1), stratum)
    )[:unallocated]:
        quotas[stratum] += 1
    return quotas


def _to_fraction(share: float) -> Fraction:
    """Convert a share to an exact fraction via its decimal string, so that 0.2 of 15 is exactly 3."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(str(share))
