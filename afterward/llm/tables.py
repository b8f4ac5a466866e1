"""Reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all columns, since filters pass corpus-specific columns through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
