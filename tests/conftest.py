"""Shared SparkSession and input table fixtures."""

from collections.abc import Iterator
from contextlib import chdir

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from afterward.session import build_session
from afterward.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_rows
from tests.support import make_arrow_table, append_input_file, get_sample_dir

# The tests run many short queries, which do not benefit from the JVM's optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local SparkSession tuned for many short queries."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of a sample dataset large enough for models to learn from."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory) -> str:
    """Copy the smallest sample dataset, add a file of edge-case rows to each table and return the directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name in SCHEMAS:
        append_input_file(data_dir, name, pq.read_table(f"{small_dir}/{name}.parquet"))
        append_input_file(
            data_dir, name, make_arrow_table(name, generate_edge_case_rows(name))
        )
    return str(data_dir)
