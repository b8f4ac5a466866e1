"""Batch and streaming readers that apply the declared schemas to input tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterward.sources import files
from afterward.sources.schemas import HOSPITAL_SCHEMAS, SCHEMAS, to_ddl
from afterward.sources.store import VersionedTable

type Tables = Mapping[str, DataFrame]

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to a versioned table in ``data_dir`` from an upstream job."""
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path):
        return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)
    versioned_table = VersionedTable(spark, f"{data_dir}/{name}")
    if not versioned_table.exists():
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor a stored table {name}"
        )
    return versioned_table.read().select(*SCHEMAS[name])


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = HOSPITAL_SCHEMAS
) -> Tables:
    """Read the named tables, defaulting to the seven hospital tables."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the files in ``<data_dir>/<name>.parquet``, regardless of their modification times."""
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The streaming file source accepts directories and glob patterns, but not a plain file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    rate_limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[name]))
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, via Arrow so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None
