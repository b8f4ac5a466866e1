"""Utilities for this package's Python tasks: size-bounded Arrow batching and file I/O on shared storage."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from posixpath import split

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Approximate amount of text a task processes at a time, regardless of partition size.
SLICE_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to just under ``SLICE_BYTES``, unless the session already configures it.

    Spark's default batches are 16 times larger, and both the JVM and the Python worker hold them off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 15 // 16)


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def annotate(
    docs: DataFrame,
    schema: str,
    annotate_fn: Callable[[list[str]], Iterable[tuple]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using ``annotate_fn``, which returns one tuple per text.

    Only the text column is serialized to Python; all other columns stay in the JVM.
    """
    configure_arrow_batch_size(docs.sparkSession)
    struct = StructType.fromDDL(schema)
    row_type = to_arrow_type(struct)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield pa.array(
                    list(annotate_fn(to_python_list(texts[row_slice]))), row_type
                )

    # Mark the UDF nondeterministic so that a filter on its result cannot make Spark evaluate it twice.
    result_col = temp_column_name()
    annotated = docs.withColumn(
        result_col,
        F.arrow_udf(annotate_batches, struct).asNondeterministic()(sanitize_text()),
    )
    return annotated.withColumns(
        {field: F.col(result_col)[field] for field in struct.names}
    ).drop(result_col)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices covering at most ``slice_bytes`` of text. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        end = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + slice_bytes, "right")),
        )
        yield slice(start, end)
        start = end


def to_python_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the bytes between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_row_batcher(
    schema: str,
) -> Callable[[Iterable[tuple]], Iterator[pa.RecordBatch]]:
    """Return a function that tasks use to group tuples into Arrow batches of about ``SLICE_BYTES`` of binary data."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def to_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in rows:
            buffer.append(row)
            buffered_bytes += sum(
                len(value) if isinstance(value, bytes) else 64 for value in row
            )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return to_batches


def open_file(location: str) -> pa.NativeFile:
    """Open a file by absolute path or URI for random-access reads."""
    filesystem, path = FileSystem.from_uri(location)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``location``."""
    filesystem, path = FileSystem.from_uri(location)
    parent_dir, _ = split(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        yield sink
    filesystem.move(temp_path, path)
