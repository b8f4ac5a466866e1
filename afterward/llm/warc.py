"""Write web pages to WARC archives, deduplicated with revisit records, and recover records from corrupt archives."""

import re
import zlib
from collections.abc import Iterator
from io import BufferedReader
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterward.llm.tasks import (
    SLICE_BYTES,
    new_file,
    open_file,
    to_python_list,
    make_row_batcher,
    iter_slices,
    sanitize_text,
)
from afterward.llm.warc_records import Gap, Record, encode_record, recover_records
from afterward.operators.joins import lookup
from afterward.session import get_shuffle_partitions
from afterward.sources.files import get_qualified_uri
from afterward.sources.scratch import materialize_as_parquet

MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
ENTRY_SCHEMA = (
    "file string, offset bigint, length bigint, problem string, record_type string, page_id bigint, url string, "
    "refers_to bigint, stated_bytes bigint, stated_digest string, payload binary"
)
SPLIT_BYTES = 2**27


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Write a gzipped record per row of ``page_id, url, html`` to a new directory, and return its manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id gets a response record and
    the rest get revisit records. Null html is written as empty, a null url as ``about:blank``, and characters not
    allowed in a header are percent-encoded. Every row gets a record: duplicate rows get identical records, and a row
    with a null id gets a response. Other columns are ignored, and empty input produces no archives. ``date`` is the
    capture time in ISO 8601.
    """
    spark = pages.sparkSession
    output_uri = get_qualified_uri(spark, output_dir)
    to_batches = make_row_batcher(MANIFEST_SCHEMA)
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    originals = (
        payloads.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
    )
    refers_to = F.when(F.col("page_id") > F.col("original"), F.col("original"))
    # Materialize the originals so Spark knows their size and only shuffles pages if it cannot use a broadcast join.
    records = lookup(
        payloads, materialize_as_parquet(originals.drop("last")), "digest"
    ).withColumns(
        {
            "refers_to": refers_to,
            "payload": F.when(refers_to.isNull(), F.col("payload")),
        }
    )

    def encode_members(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for row_slice in iter_slices(batch["payload"]):
                for row in batch[row_slice].to_pylist():
                    yield zlib.compress(encode_record(**row, date=date), wbits=31)

    def write_files(gzip_members: Iterator[bytes]) -> Iterator[tuple]:
        for file_index, first_member in enumerate(gzip_members):
            file_name = (
                f"{TaskContext.get().partitionId():08d}-{file_index:06d}.warc.gz"
            )
            n_records = 0
            n_bytes = 0
            with new_file(f"{output_uri}/{file_name}") as sink:
                for member in chain([first_member], gzip_members):
                    n_records, n_bytes = n_records + 1, n_bytes + sink.write(member)
                    if n_bytes >= file_bytes:
                        break
            yield file_name, n_records, n_bytes

    # Sort deterministically so that task retries write identical files.
    sorted_records = records.drop("original").sortWithinPartitions(
        "page_id", "digest", "url"
    )
    manifest = sorted_records.mapInArrow(
        lambda batches: to_batches(write_files(encode_members(batches))),
        MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def scan_archives(
    spark: SparkSession, input_path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per record or gap in each ``.warc`` and ``.warc.gz`` file under ``input_path``.

    The scan is materialized. ``offset`` and ``length`` give the byte range in the file. A gap has a ``problem`` and
    null record fields. ``stated_bytes`` and ``stated_digest`` are the header values for the full payload, which
    revisit records omit.

    Large files are read in parallel, in splits of ``split_bytes``. Each split finds its first record with the same
    search that resynchronizes after corruption. Empty files produce no rows.
    """
    schema = f"split bigint, {ENTRY_SCHEMA}"
    to_batches = make_row_batcher(schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, split_offset in zip(
                to_python_list(batch["path"]), to_python_list(batch["split"])
            ):
                with BufferedReader(
                    open_file(quote(path, safe=":/@")), SLICE_BYTES
                ) as source:
                    for entry in recover_records(
                        source, split_offset, split_offset + split_bytes
                    ):
                        yield split_offset, path, entry.offset, entry.length, *_to_entry_fields(
                            entry
                        )

    files = spark.read.load(
        input_path,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    (total_bytes,) = files.select(F.zeroifnull(F.sum("length"))).first()
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.filter("length > 0").select(
        "path", F.explode(split_offsets).alias("split")
    )
    repartitioned = splits.repartition(
        max(get_shuffle_partitions(spark), total_bytes // SPLIT_BYTES)
    )
    entries = materialize_as_parquet(
        repartitioned.mapInArrow(
            lambda batches: to_batches(read_splits(batches)), schema
        )
    )
    return _drop_overlapping_entries(entries).drop("split")


def recover_archives(
    spark: SparkSession,
    input_path: str,
    quarantine_log: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return the valid records from ``scan_archives``.

    Each gap's file, byte range and problem are written to a new Parquet table at ``quarantine_log``.
    """
    entries = scan_archives(spark, input_path, split_bytes)
    entries.filter("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    ).write.parquet(quarantine_log)
    return entries.filter("problem IS NULL").drop("problem")


def _drop_overlapping_entries(entries: DataFrame) -> DataFrame:
    """Drop entries that start inside a record of an earlier split, as happens when it contains a nested archive."""
    split_ranges = entries.groupBy("file", "split").agg(
        F.min("offset").alias("first"),
        F.max(F.col("offset") + F.col("length")).alias("end"),
    )
    window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (
        split_ranges.withColumn("covered", F.max("end").over(window))
        .filter("first < covered")
        .drop("first", "end")
    )
    if overlaps.isEmpty():
        return entries
    joined = entries.join(materialize_as_parquet(overlaps), ["file", "split"], "left")
    return joined.filter(F.col("offset") >= F.zeroifnull("covered")).drop("covered")


def _to_entry_fields(entry: Record | Gap) -> tuple:
    if isinstance(entry, Gap):
        return entry.problem, *[None] * 7
    get_field = entry.fields.get
    length_match = re.search(
        rb"(?im)^content-length: *([0-9]{1,18})\b", entry.http_head
    )
    return (
        None,
        get_field("warc-type"),
        _parse_page_id(get_field("page-id")),
        get_field("warc-target-uri"),
        _parse_page_id(get_field("refers-to-page-id")),
        length_match and int(length_match[1]),
        get_field("warc-payload-digest"),
        entry.payload,
    )


def _parse_page_id(value: str | None) -> int | None:
    is_integer = re.fullmatch(r"-?[0-9]{1,19}", value or "")
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None
