"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location`` as Spark resolves it, for use outside the JVM."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the names of files and directories matching a glob pattern, in descending order."""
    fs, path = _get_fs_and_path(spark, pattern)
    for status in reversed(fs.globStatus(path) or []):
        yield status.getPath().getName()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
