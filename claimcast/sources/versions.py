"""Versioned outputs with atomic commits.

Each update writes Parquet tables to a numbered folder and then adds a commit marker file.
Readers ignore folders without the marker, and a rerun overwrites them. Published versions are
never modified or deleted, so the previous state remains readable if a job is interrupted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators.frames import run_in_parallel
from claimcast.sources import files
from claimcast.sources.workspace import stage

_MARKER = "_PUBLISHED"

# Compaction fan-in: the number of parts in one tier that are merged into one part in the next.
MERGE_WIDTH = 8


@dataclass(frozen=True)
class Versions:
    """A store of numbered versions in one folder. Assumes a single writer at a time."""

    spark: SparkSession
    folder: str

    def path(self, version: int, name: str) -> str:
        return f"{self.folder}/v{version:08d}/{name}"

    def published(self) -> list[int]:
        pattern = f"{files.escape_glob(self.folder)}/v[0-9]*/{_MARKER}"
        return sorted(
            int(path.split("/")[-2][1:]) for path in files.glob(self.spark, pattern)
        )

    def is_published(self, version: int) -> bool:
        return files.exists(self.spark, self.path(version, _MARKER))

    def next_version(self) -> int:
        return max(self.published(), default=-1) + 1

    def _readable(self) -> list[int]:
        published = self.published()
        if not published:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return published

    def latest(self) -> int:
        return self._readable()[-1]

    def write(self, version: int, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an unpublished version and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path(version, name))
        return self.spark.read.schema(df.schema).parquet(self.path(version, name))

    def publish(self, version: int) -> None:
        files.touch(self.spark, self.path(version, _MARKER))

    def publish_tables(self, **tables: DataFrame | Callable[[str], None]) -> int:
        """Write and atomically publish the tables as the next version, and return its number.

        To write other artifacts, pass a callable that takes the output path instead of a DataFrame.
        """
        version = self.next_version()

        def write_output(name: str) -> None:
            if isinstance(tables[name], DataFrame):
                self.write(version, name, tables[name])
            else:
                tables[name](self.path(version, name))

        run_in_parallel(self.spark, write_output, tables, at_once=len(tables))
        self.publish(version)
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table from one version, by default the latest."""
        return self.read_appended(name, [self.latest() if version is None else version])

    def read_appended(
        self, name: str, versions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read an append-only table across ``versions``, by default all published ones."""
        versions = self._readable() if versions is None else versions
        return self.spark.read.parquet(
            *(self.path(version, name) for version in versions)
        )


def _first_covered_version(version: int) -> int:
    """Return the earliest version whose changes are compacted into ``version``."""
    span = 1
    while (version + 1) % (span * MERGE_WIDTH) == 0:
        span *= MERGE_WIDTH
    return version + 1 - span


def covering_versions(first: int, last: int) -> list[int]:
    """Return the versions to read to cover all changes from ``first`` to ``last``."""
    versions = []
    while last >= first:
        versions.append(last)
        last = _first_covered_version(last) - 1
    return versions


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with incremental writes and tiered compaction.

    Most versions store only their changes. Every 8th also compacts the previous 7, every 64th the
    previous 63, and so on. Both the number of parts to read and the write amplification therefore
    grow logarithmically with the number of versions. ``merge`` must give the same result however
    the rows are batched, e.g. the latest row per key or sums per key. Compacted parts are sorted
    by ``sort_by`` so that filters on those columns can skip most files.
    """

    versions: Versions
    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    sort_by: tuple[str, ...] = ()

    def write(self, version: int, changes: DataFrame) -> DataFrame:
        """Write a version's changes, compacting if due, and return the stored rows."""
        to_compact = covering_versions(_first_covered_version(version), version - 1)
        if not to_compact:
            return self.versions.write(version, self.name, self.merge(changes))
        merged = self.merge(
            self.versions.read_appended(self.name, to_compact).unionByName(changes)
        )
        if self.sort_by:
            # Stage first, or sampling the range boundaries would run a micro-batch twice.
            partitioned = stage(merged).repartitionByRange(*self.sort_by)
            merged = partitioned.sortWithinPartitions(*self.sort_by)
        return self.versions.write(version, self.name, merged)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest published one."""
        version = self.versions.latest() if version is None else version
        return self.merge(
            self.versions.read_appended(self.name, covering_versions(0, version))
        )
