"""Running totals and quantiles match a single-machine calculation when groups span many range partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from afterward.operators import metrics, quantiles
from afterward.operators.ordering import with_row_number, with_running_totals
from tests.support import pairwise_auc, to_pandas


@pytest.fixture
def skewed(spark, configure):
    """Return skewed rows for eight range partitions: half in one group, a sixth null-keyed, the rest in tiny groups."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(6000, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 500 WHEN id % 3 != 0 THEN id div 7 END AS team",
        "double(pmod(hash(id), 900)) / 4 AS value",
        "pmod(hash(id, 1), 5L) AS amount",
    )


def test_running_totals_match_pandas_cumsum(skewed):
    totals = with_running_totals(
        skewed, [F.desc("value"), "id"], {"amount": F.col("amount")}, ["team"]
    )
    pdf = to_pandas(totals).sort_values(["value", "id"], ascending=[False, True])
    groups = pdf.groupby("team", dropna=False).amount

    assert len(pdf) == 6000
    assert pdf.amount_so_far.equals(groups.cumsum())
    assert pdf.amount_total.equals(groups.transform("sum"))


def test_skewed_group_is_split_across_partitions(skewed):
    partition_sizes = to_pandas(
        with_row_number(skewed, ["id"], ["team"]).select(F.spark_partition_id())
    ).value_counts()
    assert len(partition_sizes) == 8
    assert partition_sizes.max() < 6000 / 4


def test_ungrouped_row_numbers_start_at_zero(skewed):
    pdf = to_pandas(with_row_number(skewed, [F.desc("id")]))
    assert (pdf.position == 5999 - pdf.id).all()


def test_auc_counts_pairs_within_and_across_partitions(skewed):
    df = skewed.selectExpr(
        "team <=> 500 AS large",
        "value AS score",
        "int(value + 60 * amount > 300) AS label",
    )
    actual = dict(metrics.auc(df, "label", ["large"]).select("large", "auc").collect())
    expected = {
        is_large: pairwise_auc(group.label, group.score)
        for is_large, group in to_pandas(df).groupby("large")
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_results_are_unchanged_after_shuffle_output_loss(spark, skewed):
    df = skewed.selectExpr(
        "id", "value AS score", "amount % 2 AS label", "id % 3 AS team"
    )
    results = [with_row_number(df, ["score", "id"]), metrics.auc(df, "label", ["team"])]
    expected = [sorted(result.collect()) for result in results]

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [sorted(result.collect()) for result in results] == expected


def test_quartiles_and_moments_match_pandas(skewed):
    groups = quantiles.compute_distribution(skewed, ["team"]).groupBy("team")
    stats = to_pandas(
        groups.agg(*quantiles.quartiles(), quantiles.mean(), quantiles.sample_stddev())
    )
    expected = (
        to_pandas(skewed)
        .groupby("team", dropna=False)
        .value.describe()[["25%", "50%", "75%", "mean", "std"]]
    )
    np.testing.assert_allclose(
        stats.set_index("team").sort_index(), expected, atol=1e-9
    )


def test_median_interpolates_for_even_row_count(spark):
    df = spark.createDataFrame(pd.DataFrame({"some": [1, 2, 3, 4]})).withColumn(
        "none", F.lit(None).cast("int")
    )
    assert quantiles.medians(df, ["some", "none"]) == {"some": 2.5}
    assert quantiles.medians(df.limit(0), ["some"]) == {}
