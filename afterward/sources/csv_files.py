"""Read and write CSV files with a header, round-tripping string values losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from afterward.sources.schemas import Schema, to_ddl
from afterward.sources.store import get_latest_version, commit_version

# Quotes are doubled as in RFC 4180, so backslashes are literal. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for one task.
ROWS_PER_FILE = 2_000_000

# Spark's default format would truncate timestamps to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CORRUPT_RECORD_COLUMN = "unparsed_line"


def write_csv(rows: DataFrame, location: str) -> str:
    """Write ``rows`` as a new CSV version that supersedes earlier ones, and return its directory."""
    writer = rows.write.options(
        **CSV_OPTIONS,
        lineSep="\n",
        timestampFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    return commit_version(rows.sparkSession, location, writer.csv)


def read_csv(
    spark: SparkSession,
    location: str,
    declared_schema: Schema,
    keep_empty_text: bool = False,
    keep_unparsed: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, a directory of CSV files, or the output of ``write_csv``.

    The header determines the columns. Types come from ``declared_schema``; those of undeclared columns
    are inferred, which costs an extra scan. A quoted empty string is null unless ``keep_empty_text`` is set.
    Malformed records raise an error, or are returned in the ``unparsed_line`` column if ``keep_unparsed``
    is set.

    Files are split across tasks at line breaks. Set ``multi_line`` if values contain line breaks; each file is
    then read by one task. The output of ``write_csv`` is always read in multiline mode, as its files are small.
    """
    latest_version = get_latest_version(spark, location)
    path = latest_version.folder if latest_version else location
    options = {
        **CSV_OPTIONS,
        "multiLine": multi_line or latest_version is not None,
        "enforceSchema": False,
    }
    if keep_empty_text:
        # nullValue defaults to the empty string. Override it with a sentinel that will not occur in the data.
        options["nullValue"] = uuid.uuid4().hex

    detected_schema = dict(spark.read.options(**options).csv(path).dtypes)
    if not detected_schema.keys() <= declared_schema.keys():
        detected_schema = dict(
            spark.read.options(**options, inferSchema=True).csv(path).dtypes
        )
    schema = {
        name: declared_schema.get(name, dtype)
        for name, dtype in detected_schema.items()
    }

    reader = spark.read.options(**options)
    if keep_unparsed:
        return reader.csv(
            path,
            to_ddl({**schema, CORRUPT_RECORD_COLUMN: "string"}),
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
    return reader.csv(path, to_ddl(schema), mode="FAILFAST")
