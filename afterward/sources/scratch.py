"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Unlike ``checkpointed``, this allows column pruning."""
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def resolve_shared_dir(configured_dir: str | None, master: str) -> str:
    """Return the configured directory, falling back to a temporary one in local mode only."""
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="afterward-")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            resolve_shared_dir(spark.conf.get("spark.checkpoint.dir", None), sc.master)
        )
    return sc.getCheckpointDir()
