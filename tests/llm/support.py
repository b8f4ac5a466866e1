"""Synthetic text, edge-case rows and DataFrame helpers shared by the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.sources.tables import create_small_dataframe

SYLLABLES = (
    "ba",
    "den",
    "ti",
    "lo",
    "mur",
    "sé",
    "ka",
    "wen",
    "or",
    "ñu",
    "pha",
    "ix",
    "ge",
    "ul",
    "st",
    "ya",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "\x00a\x0bb\x1cc\xa0d\u2028e",
    "漢字だけの文章です。😀 İ \u017f \u212a",
    "a\n\na\r\na\n",
)


def words(count: int, seed: int) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "count", "row", "dotted.name")}
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int | None, dict]:
    return {row[id_column]: row for row in collect_rows(df)}


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("Python", "Pandas", "Arrow"))
