"""Permutation importance: the drop in a model's AUC when the values of one feature are permuted."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.draws import DEFAULT_SEED, random_hash
from afterward.operators import metrics
from afterward.operators.ordering import with_row_number
from afterward.session import run_concurrently
from afterward.sources.tables import create_small_dataframe

NO_PERMUTED_FEATURE = -1


def permutation_importance(
    rows: DataFrame,
    key: str,
    label: str,
    fields: Sequence[str],
    score: Callable[[DataFrame], DataFrame],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ``baseline_auc``, ``permuted_auc`` and ``auc_drop`` for each field.

    ``score`` must add a ``score`` column to a DataFrame. Joining two independent random orderings on row number
    pairs each row with a donor row, giving a uniform permutation of the whole table. Each field in turn takes its
    permuted value from that donor, so only one join is needed.
    """

    def make_numbering_task(salt: str, *columns) -> Callable[[], DataFrame]:
        return lambda: with_row_number(
            rows.select(key, *columns), [random_hash(seed, salt, key), key]
        ).drop(key)

    recipients_df, donors_df = run_concurrently(
        rows.sparkSession,
        [
            make_numbering_task("taker", label, *fields),
            make_numbering_task("donor", F.struct(*fields).alias("donor")),
        ],
    )
    permuted_index = F.explode(
        F.sequence(F.lit(NO_PERMUTED_FEATURE), F.lit(len(fields) - 1))
    )
    field_exprs = [
        f"if(shuffled = {index}, donor.`{name}`, `{name}`) AS `{name}`"
        for index, name in enumerate(fields)
    ]
    permuted_df = (
        recipients_df.join(donors_df, "position")
        .withColumn("shuffled", permuted_index)
        .selectExpr("shuffled", label, *field_exprs)
    )
    aucs = dict(
        metrics.auc(score(permuted_df), label, ["shuffled"])
        .select("shuffled", "auc")
        .collect()
    )

    auc_rows = [
        (name, aucs.get(NO_PERMUTED_FEATURE), aucs.get(index))
        for index, name in enumerate(fields)
    ]
    auc_df = create_small_dataframe(
        rows.sparkSession,
        auc_rows,
        "feature string, baseline_auc double, permuted_auc double",
    )
    return auc_df.withColumn("auc_drop", F.col("baseline_auc") - F.col("permuted_auc"))
