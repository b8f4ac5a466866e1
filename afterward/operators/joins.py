"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.sources.tables import collect_if_small

# Limits on the range predicates pushed down to a scan, and on the key blocks collected to derive them.
MAX_RANGES = 32
MAX_BLOCKS = 100_000
# Maximum rows per join key that one task can process without becoming a straggler.
MAX_ROWS_PER_KEY = 100_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_null: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a lookup ``table`` with one row per key.

    Adaptive query execution (AQE) broadcasts the table if it is small and otherwise splits skewed
    partitions across tasks. However, it only splits joins with a dedicated shuffle on both sides, which
    a plain join lacks when the preceding or following step groups by the same key. Null-safe equality
    uses a different partitioning from those aggregations, so this join gets its own shuffles.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    if not match_null:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in key_aliases)
        table = table.filter(keys_not_null)
        rows = rows.filter(keys_not_null) if how in ("inner", "left_semi") else rows
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def has_key_skew(rows: DataFrame, key: str) -> bool:
    """Return whether any non-null key exceeds ``MAX_ROWS_PER_KEY``, in which case joins on it need ``lookup``."""
    return (
        not rows.filter(F.isnotnull(key))
        .groupBy(key)
        .count()
        .filter(F.col("count") > MAX_ROWS_PER_KEY)
        .isEmpty()
    )


def prefilter_by_key_ranges(
    table: DataFrame, keys_df: DataFrame, key: str, block: int = 1
) -> DataFrame:
    """Filter ``table`` ahead of a join to a few ranges that cover every integer key in ``keys_df``.

    Unlike a join, range predicates are pushed down to the Parquet scan and enable data skipping. Ranges are built
    from blocks of ``block`` keys. If the keys span too many blocks to benefit, the table is returned unfiltered.
    """
    bounds_df = (
        keys_df.filter(F.isnotnull(key))
        .groupBy(F.expr(f"{key} div {block}"))
        .agg(F.min(key), F.max(key))
    )
    if (block_bounds := collect_if_small(bounds_df, MAX_BLOCKS)) is None:
        return table
    blocks = sorted(block_bounds)
    largest_gap_indices = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1][0] - blocks[i][0]
    )[: MAX_RANGES - 1]
    boundaries = sorted(
        {
            0,
            len(blocks),
            *(i for i in largest_gap_indices if blocks[i][0] - blocks[i - 1][0] > 1),
        }
    )
    predicates = [
        F.col(key).between(blocks[start][1], blocks[end - 1][2])
        for start, end in pairwise(boundaries)
    ]
    return table.filter(reduce(or_, predicates, F.lit(False)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
