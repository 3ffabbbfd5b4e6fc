"""Versioned job output that cannot be corrupted by an interrupted run.

Nothing is overwritten or deleted. Each write goes to the next numbered subfolder, such as
``edges/000002-full``, and is committed only once Spark has written its ``_SUCCESS`` marker. Readers
therefore see the old state or the new one, never a mix, and a rerun supersedes any partial output
from an interrupted run. Assumes a single writer at a time.
"""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillgraph.plans.concurrency import run_concurrently
from quillgraph.plans.workspace import get_shared_root
from quillgraph.sources import filesystem
from quillgraph.sources.csv import DIALECT_OPTIONS

log = logging.getLogger(__name__)

FULL_SNAPSHOT_LABEL = "full"
VERSION_NAME_PATTERN = re.compile(r"(\d+)-(.+)")
# Label prefix of a compacted version: "merged-from-N" supersedes all versions from N up to itself.
MERGED_FROM_PREFIX = "merged-from-"


@dataclass(frozen=True)
class Version:
    """One numbered subfolder, with a label that identifies its contents."""

    number: int
    label: str
    path: str

    @property
    def covers_from(self) -> int:
        """The number of the oldest version whose rows are included in this one."""
        if self.label.startswith(MERGED_FROM_PREFIX):
            return int(self.label.removeprefix(MERGED_FROM_PREFIX))
        return 1 if self.label == FULL_SNAPSHOT_LABEL else self.number


@dataclass(frozen=True)
class VersionedFolder:
    """A folder that stores each write as a new version in its own subfolder."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, label: str = FULL_SNAPSHOT_LABEL) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        path = self._next_path(label)
        df.write.option(filesystem.MARK_SUCCESS_KEY, True).parquet(path)
        log.info("wrote %s", path)
        return _read_paths(self.spark, df.schema, [path])

    def write_csv(self, df: DataFrame) -> str:
        """Write ``df`` as CSV files with a header and return the output path."""
        path = self._next_path(FULL_SNAPSHOT_LABEL)
        df.write.option(filesystem.MARK_SUCCESS_KEY, True).options(
            **DIALECT_OPTIONS
        ).csv(path)
        log.info("wrote %s", path)
        return path

    def finished(self, label: str | None = None) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in self._attempts():
            if label in (None, version.label) and self._is_finished(version):
                yield version

    def in_force(self) -> list[Version]:
        """Return the active committed versions, newest first. Superseded ones are skipped without a marker check."""
        versions = []
        for version in self._attempts():
            if (
                not versions or version.number < versions[-1].covers_from
            ) and self._is_finished(version):
                versions.append(version)
        return versions

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.finished(label), None)

    def has(self, label: str | None = None) -> bool:
        """Return whether a committed version exists."""
        return self.latest(label) is not None

    def read_all(
        self, schema: StructType | str, before: Version | None = None
    ) -> DataFrame:
        """Read all committed Parquet versions of an append-only folder."""
        paths = [
            version.path
            for version in self.finished()
            if not before or version.number < before.number
        ]
        return _read_paths(self.spark, schema, paths)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the latest committed Parquet version."""
        version = self.latest(label)
        if version is None:
            raise FileNotFoundError(f"{self.path} has no finished version.")
        return self.spark.read.parquet(version.path)

    def read_or_write(
        self, build: Callable[[], DataFrame], label: str = FULL_SNAPSHOT_LABEL
    ) -> DataFrame:
        """Read the committed version with this label, building and writing it first if it does not exist."""
        return self.read(label) if self.has(label) else self.write(build(), label)

    def _is_finished(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/_SUCCESS")

    def _attempts(self) -> list[Version]:
        matches = map(
            VERSION_NAME_PATTERN.fullmatch, filesystem.children(self.spark, self.path)
        )
        versions = [
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _next_path(self, label: str) -> str:
        number = max((version.number for version in self._attempts()), default=0) + 1
        return f"{self.path}/{number:06d}-{label}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only its changes, so its cost does not grow with the table. ``merge`` reduces
    the rows of each key to one. It runs on read, and also compacts the newer versions once more than
    ``compact_after`` are active. Compaction skips older versions that are much larger, so a row is
    rewritten only a logarithmic number of times.
    """

    folder: VersionedFolder
    schema: StructType | str
    key: Sequence[str]
    merge: Callable[[GroupedData], DataFrame]
    compact_after: int = 16

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self.folder.has(label)

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Insert new keys and update existing ones. ``changes`` must have one row per key."""
        self.folder.write(changes, label)
        versions = self.folder.in_force()
        if len(versions) > self.compact_after:
            to_compact = _select_versions_to_compact(versions)
            compacted_label = (
                FULL_SNAPSHOT_LABEL
                if to_compact == versions
                else f"{MERGED_FROM_PREFIX}{to_compact[-1].covers_from}"
            )
            self.folder.write(self._rows(to_compact), compacted_label)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._rows(self.folder.in_force())

    def _rows(self, versions: list[Version]) -> DataFrame:
        df = _read_paths(
            self.folder.spark, self.schema, [version.path for version in versions]
        )
        return self.merge(df.groupBy(*self.key)) if len(versions) > 1 else df


def merge_by_max(*columns: str) -> Callable[[GroupedData], DataFrame]:
    """Return a merge function that keeps each key's greatest row by ``columns``, with nulls sorting lowest."""

    def merge(grouped: GroupedData) -> DataFrame:
        return (
            grouped.agg(F.max(F.struct(*columns)).alias("winner"))
            .select("*", "winner.*")
            .drop("winner")
        )

    return merge


def merge_by_sum(*columns: str) -> Callable[[GroupedData], DataFrame]:
    """Return a merge function that sums deltas per key. It is not idempotent, so never repeat an upsert."""
    return lambda grouped: grouped.agg(
        *[F.sum(column).alias(column) for column in columns]
    )


class Outputs:
    """The output folder of one job. Defaults to a new folder under the shared root if ``out_dir`` is not set."""

    def __init__(self, spark: SparkSession, out_dir: str | os.PathLike | None):
        self.spark = spark
        self.path = (
            os.fspath(out_dir).rstrip("/")
            if out_dir
            else f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"
        )

    def __getitem__(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def write(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        csv: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write new versions of several Parquet ``tables`` and ``csv`` outputs concurrently."""
        run_concurrently(
            self.spark,
            *[partial(self[name].write, df) for name, df in (tables or {}).items()],
            *[partial(self[name].write_csv, df) for name, df in (csv or {}).items()],
        )


def _select_versions_to_compact(versions: list[Version]) -> list[Version]:
    """Return the newest versions, stopping before one that covers over twice the writes of all newer ones combined."""
    for count, older in enumerate(versions[2:], start=2):
        if older.number - older.covers_from + 1 > 2 * (
            versions[0].number - older.number
        ):
            return versions[:count]
    return versions


def _read_paths(
    spark: SparkSession, schema: StructType | str, paths: list[str]
) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)
