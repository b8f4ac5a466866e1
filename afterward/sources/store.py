"""Versioned job outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new version directory, which becomes visible only once its commit marker exists. A job that fails
mid-write therefore leaves the previous version active. Versions are never deleted, and each location
supports only one writer at a time.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterward.session import run_concurrently
from afterward.sources import files
from afterward.sources.scratch import new_scratch_dir

COMMIT_MARKER = "_COMPLETE"
VERSION_DIR_PATTERN = re.compile(
    r"(?P<number>\d{8})\.(?P<kind>full|change|since(?P<since>\d+))\.(?P<mark>-?\d*)\.\w+"
)

# Fan-in for tiered compaction: this many versions are merged into one at each tier. Over n writes, a row is
# rewritten log(n) times, and a read scans on the order of MERGE_WIDTH * log(n) directories.
MERGE_WIDTH = 8


class Version(NamedTuple):
    """A committed write covering versions ``since`` through ``number``. ``mark`` is its input high-water mark."""

    number: int
    since: int
    mark: int | None
    folder: str

    @property
    def full(self) -> bool:
        """Whether this version is a full snapshot of the table."""
        return self.since == 1


def get_latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(_iter_versions_descending(spark, location), None)


def get_active_versions(spark: SparkSession, location: str) -> list[Version]:
    """Return the latest snapshot and subsequent deltas, oldest first. Raise FileNotFoundError if none exist."""
    if versions := list(_iter_versions_descending(spark, location)):
        return versions[::-1]
    raise FileNotFoundError(f"nothing is stored at {location}")


def commit_version(
    spark: SparkSession,
    location: str,
    write: Callable[[str], None],
    since: int = 1,
    mark: int | None = None,
) -> str:
    """Call ``write`` with the next version directory, commit that version and return its path."""
    previous = get_latest_version(spark, location)
    version_number = previous.number + 1 if previous else 1
    kind = (
        "full"
        if since == 1
        else "change" if since == version_number else f"since{since}"
    )
    version_dir = f"{location}/{version_number:08d}.{kind}.{'' if mark is None else mark}.{uuid.uuid4().hex[:12]}"
    write(version_dir)
    files.touch(spark, f"{version_dir}/{COMMIT_MARKER}")
    return version_dir


def _iter_versions_descending(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield the committed versions that have not been superseded, newest first."""
    min_covered = math.inf
    for name in files.iter_names_descending(spark, f"{location}/[0-9]*"):
        match = VERSION_DIR_PATTERN.fullmatch(name)
        if (
            match
            and int(match["number"]) < min_covered
            and files.exists(spark, f"{location}/{name}/{COMMIT_MARKER}")
        ):
            min_covered = (
                1 if match["kind"] == "full" else int(match["since"] or match["number"])
            )
            mark = int(match["mark"]) if match["mark"] else None
            yield Version(int(match["number"]), min_covered, mark, f"{location}/{name}")
            if min_covered == 1:
                return


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table. Added rows are upserted if it has a ``key`` and appended otherwise.

    Added rows are sorted by ``order``, which enables data skipping for filters on the first sort column.
    """

    spark: SparkSession
    location: str
    key: str | None = None
    order: Sequence[str] = ()

    def replace(self, rows: DataFrame, mark: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame backed by the new snapshot."""
        version_dir = commit_version(
            self.spark, self.location, rows.write.parquet, mark=mark
        )
        return self.spark.read.schema(rows.schema).parquet(version_dir)

    def add(self, rows: DataFrame, mark: int) -> None:
        """Append or upsert ``rows``, unless the table's high-water mark has already reached ``mark``."""
        if self.has_reached(mark):
            return
        active_versions = list(_iter_versions_descending(self.spark, self.location))[
            ::-1
        ]
        version_number, compaction_span = (
            active_versions[-1].number + 1 if active_versions else 1
        ), 1
        while version_number % (compaction_span * MERGE_WIDTH) == 0:
            compaction_span *= MERGE_WIDTH
        to_compact = [
            version
            for version in active_versions
            if version.since > version_number - compaction_span
        ]
        if to_compact:
            reader = self.spark.read.schema(rows.schema)
            rows = self._newest_rows(
                [*(reader.parquet(version.folder) for version in to_compact), rows]
            )
        if self.order:
            rows = rows.sort(*self.order)
        commit_version(
            self.spark,
            self.location,
            rows.write.parquet,
            to_compact[0].since if to_compact else version_number,
            mark,
        )

    def read(self) -> DataFrame:
        """Read the current table state, merging the latest snapshot with subsequent deltas."""
        snapshot_dir, *delta_dirs = [
            version.folder for version in get_active_versions(self.spark, self.location)
        ]
        if not (self.key and delta_dirs):
            return self.spark.read.parquet(snapshot_dir, *delta_dirs)
        snapshot_df = self.spark.read.parquet(snapshot_dir)
        delta_dfs = [
            self.spark.read.schema(snapshot_df.schema).parquet(delta_dir)
            for delta_dir in delta_dirs
        ]
        unchanged_df = snapshot_df.join(
            reduce(DataFrame.unionByName, delta_dfs), self.key, "left_anti"
        )
        return unchanged_df.unionByName(self._newest_rows(delta_dfs)).select(
            snapshot_df.columns
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return get_latest_version(self.spark, self.location) is not None

    def mark(self) -> int | None:
        """Return the high-water mark of the latest version, if any."""
        latest_version = get_latest_version(self.spark, self.location)
        return latest_version.mark if latest_version else None

    def has_reached(self, mark: int) -> bool:
        """Return whether the committed high-water mark is at least ``mark``."""
        committed_mark = self.mark()
        return committed_mark is not None and committed_mark >= mark

    def _newest_rows(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Union ``dfs``, given oldest first, keeping only the latest row per key if the table has one."""
        if not self.key:
            return reduce(DataFrame.unionByName, dfs).hint("rebalance")
        union_df = reduce(
            DataFrame.unionByName,
            [df.withColumn("_age", F.lit(-i)) for i, df in enumerate(dfs)],
        )
        ranked_df = union_df.withColumn(
            "_age", F.row_number().over(Window.partitionBy(self.key).orderBy("_age"))
        )
        return ranked_df.filter("_age = 1").drop("_age")


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Save a fitted pipeline as a new version that supersedes earlier ones."""
    commit_version(spark, location, model.write().session(spark).save)


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest pipeline saved at ``location``. Raise FileNotFoundError if there is none."""
    return (
        PipelineModel.read()
        .session(spark)
        .load(get_active_versions(spark, location)[-1].folder)
    )


class Outputs:
    """Output directory for a job's tables and models. Defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.location}/{name}"

    def table(self, name: str, key: str | None = None) -> VersionedTable:
        """Return the named output table."""
        return VersionedTable(self.spark, self.path(name), key)

    def store(
        self, **outputs: DataFrame | Callable[[], DataFrame] | PipelineModel
    ) -> dict[str, DataFrame]:
        """Overwrite tables and models concurrently, and return the tables read back from storage.

        If building a DataFrame triggers Spark jobs, pass it as a callable so those jobs also run concurrently.
        """

        def write_output(name: str) -> DataFrame | None:
            output = outputs[name]
            if isinstance(output, PipelineModel):
                return save_model(self.spark, output, self.path(name))
            return self.table(name).replace(output() if callable(output) else output)

        results = run_concurrently(
            self.spark, [partial(write_output, name) for name in outputs]
        )
        return {name: df for name, df in zip(outputs, results) if df is not None}
