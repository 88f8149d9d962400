"""Versioned, file-based tables with atomic writes.

Spark's overwrite mode deletes a table before writing the new one, and an interrupted append can
leave partial output. Each write here therefore goes to a new version directory, which becomes
visible once Spark has written its ``_SUCCESS`` marker::

    city_facts/00000001-whole   superseded
    city_facts/00000002-whole   the table is the latest full version ...
    city_facts/00000003-added   ... plus any later appends

A table maintained by a stream is partitioned into ``part=N`` subdirectories, so that individual
partitions can be read and rewritten::

    city_facts/00000004-whole/part=0
    city_facts/00000004-whole/part=1   superseded
    city_facts/00000005-batch          superseded
    city_facts/00000006-parts/part=1   earlier batches compacted into the affected partitions
    city_facts/00000007-batch          pending compaction

Concurrent writes to a table are not supported.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velocensus.storage.files import Location

_VERSION_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?:(?P<commit>[0-9a-f]{32})-)?(whole|added|batch|parts)"
)
_PARTITION_COLUMN = "part"

DataFrameFactory = Callable[[], DataFrame]
Transform = Callable[[DataFrame], DataFrame]


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


class Commit:
    """Context manager that atomically commits writes to tables in the same base directory.

    Version directories include the commit name and become visible only once the ``commits/NAME``
    marker is written on successful exit.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.name = uuid.uuid4().hex
        self._marker = Location(spark, f"{base_dir}/commits/{self.name}")

    def __enter__(self) -> "Commit":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type is None:
            self._marker.touch()


class StoredTable:
    """A versioned table that reads as ``initial()``, or as empty, until its first write.

    Only the columns in ``schema`` are stored. Without a schema, it is inferred from the stored
    files, so the table must be written before it is read.
    """

    _ADDITION = "added"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        initial: DataFrameFactory | None = None,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._path = path
        self._folder = Location(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._initial = initial
        self._format = file_format
        self._written_here: list[str] = []
        # Committed versions are immutable, so their partition listings can be cached.
        self._finished: dict[str, list[int]] = {}

    def current_paths(self) -> list[str]:
        """Return the directories that make up the current table, oldest first."""
        return [f"{self._path}/{leaf}" for leaf in self._leaves(self._current())]

    def superseded_paths(self) -> list[str]:
        """Return unreferenced version directories older than the latest committed version."""
        current = self._current()
        referenced = {leaf.partition("/")[0] for leaf in self._leaves(current)} | set(
            current[:1]
        )
        older = [
            version for version in self._versions() if current and version < current[-1]
        ]
        return [
            f"{self._path}/{version}" for version in older if version not in referenced
        ]

    def next_version(self) -> int:
        """Return the next version number, skipping numbers used by interrupted writes."""
        versions = self._versions()
        return _parse_version_number(versions[-1]) + 1 if versions else 1

    def read(self) -> DataFrame:
        """Read a snapshot of the current table; later writes are not visible in the result."""
        if current := self._current():
            return self._load(current)
        return (
            self._initial() if self._initial else empty_frame(self._spark, self._schema)
        )

    def ensure(self) -> None:
        """Create the table if it does not exist."""
        if not self._current():
            self._write(self.read(), "whole")

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(empty_frame(self._spark, self._schema))

    def append(self, rows: DataFrame, commit: Commit | None = None) -> DataFrame:
        """Append the rows without deduplicating and return them as stored."""
        if self._initial:
            self.ensure()
        return self._write(rows, self._ADDITION if self._current() else "whole", commit)

    def replace(self, rows: DataFrame, commit: Commit | None = None) -> DataFrame:
        """Overwrite the table with the rows and return them as stored.

        The rows may be derived from the table itself. The replaced version is retained for
        active readers. Older versions are deleted if this instance wrote them.
        """
        return self._supersede(rows, "whole", commit)

    def replace_files(self, write_fn: Callable[[str], object]) -> str:
        """Overwrite the table by calling ``write_fn`` on a new directory, and return its path."""
        version_dir = f"{self._path}/{self.next_version():08d}-whole"
        Location(self._spark, f"{version_dir}/_STARTED").touch()
        write_fn(version_dir)
        Location(self._spark, f"{version_dir}/_SUCCESS").touch()
        return version_dir

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.children() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _is_finished(self, version: str) -> bool:
        if version not in self._finished and self._folder.holds(f"{version}/_SUCCESS"):
            commit_name = _VERSION_PATTERN.match(version)["commit"]
            if commit_name is None or self._folder.holds(f"../commits/{commit_name}"):
                self._finished[version] = self._parts_in(version)
        return version in self._finished

    def _parts_in(self, version: str) -> list[int]:
        if version in self._finished or not version.endswith(("whole", "parts")):
            return self._finished.get(version, [])
        partition_dirs = Location(self._spark, f"{self._path}/{version}").children(
            f"{_PARTITION_COLUMN}=*"
        )
        return [int(name.partition("=")[2]) for name in partition_dirs]

    def _current(self) -> list[str]:
        current, seen_compaction = [], False
        for version in reversed(self._versions()):
            if not (
                seen_compaction and version.endswith("batch")
            ) and self._is_finished(version):
                current.append(version)
                seen_compaction |= version.endswith("parts")
                if version.endswith("whole"):
                    break
                if not version.endswith(("added", "parts", self._ADDITION)):
                    raise RuntimeError(
                        f"A stream has unmerged batches in {self._path}."
                    )
        return current[::-1]

    def _leaves(
        self, versions: list[str], parts: Collection[int] | None = None
    ) -> list[str]:
        """Return the latest directory of each partition, plus any unpartitioned versions."""
        latest = {
            part: version for version in versions for part in self._parts_in(version)
        }
        partition_dirs = [
            f"{version}/{_PARTITION_COLUMN}={p}"
            for p, version in latest.items()
            if parts is None or p in parts
        ]
        return sorted(
            partition_dirs
            + [version for version in versions if not self._parts_in(version)]
        )

    def _supersede(
        self, rows: DataFrame, kind: str, commit: Commit | None = None
    ) -> DataFrame:
        superseded = set(self.superseded_paths())
        to_delete = [
            version
            for version in self._written_here
            if f"{self._path}/{version}" in superseded
        ]
        stored_df = self._write(rows, kind, commit)
        for version in to_delete:
            Location(self._spark, f"{self._path}/{version}").remove()
            self._written_here.remove(version)
        return stored_df

    def _write(
        self, rows: DataFrame, kind: str, commit: Commit | None = None
    ) -> DataFrame:
        version = "-".join(
            filter(None, [f"{self.next_version():08d}", commit and commit.name, kind])
        )
        if self._schema and rows.columns != self._schema.names:
            rows = rows.select(self._schema.names)
        self._save(rows, version)
        self._written_here.append(version)
        return self._load([version], schema=rows.schema)

    def _save(
        self, rows: DataFrame, version: str, *split_by: str, **options: object
    ) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if split_by:
            writer = writer.partitionBy(*split_by).options(**options)
        writer.save(f"{self._path}/{version}", self._format)

    def _load(
        self,
        versions: list[str],
        parts: Collection[int] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        paths = [f"{self._path}/{leaf}" for leaf in self._leaves(versions, parts)]
        if not paths:
            return empty_frame(self._spark, self._schema)
        return self._spark.read.load(paths, self._format, schema or self._schema)


@dataclass(frozen=True)
class KeyedOutput:
    """Definition of a streaming output table with one row per key.

    ``resolve`` reduces rows to one per key. Its result must not depend on row order, grouping or
    duplicates, which also makes merging a batch idempotent. ``part`` returns the integer partition
    expression, whose value must be the same for all versions of a key. Within a partition, filters
    can skip files using the first ``sort_by`` column and the Bloom filters on the ``looked_up_by``
    columns.
    """

    name: str
    schema: str | None
    resolve: Transform
    part: Callable[[], Column] | None = None
    sort_by: Sequence[str] = ()
    looked_up_by: Sequence[str] = ()

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the output as of the last committed batch, even while its stream is running."""
        return MergedTable(spark, output_dir, self).read()


class MergedTable(StoredTable):
    """A merge-on-read table for a ``KeyedOutput``. Upsert cost scales with batch size.

    Batches are stored alongside the base data and merged on read until they are compacted into
    the affected partitions.
    """

    COMPACT_AFTER = 32
    _ADDITION = "batch"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        output: KeyedOutput,
        initial: DataFrameFactory | None = None,
    ):
        super().__init__(spark, f"{base_dir}/{output.name}", output.schema, initial)
        self._output = output
        self._touched: dict[str, list[int]] = {}

    def read(
        self, key_filter: Transform | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read one row per key from ``parts``, applying ``key_filter`` before merging versions."""
        current = self._current()
        stored_df = self._load_parts(current, parts)
        filtered_df = key_filter(stored_df) if key_filter else stored_df
        return (
            self._output.resolve(filtered_df)
            if _filter_batch_versions(current)
            else filtered_df
        )

    def read_unresolved(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read every stored version of each key in ``parts`` (all partitions by default)."""
        return self._load_parts(self._current(), parts)

    def read_compacted(self) -> DataFrame:
        """Read the stored table without its pending batches, which avoids a shuffle."""
        return self._load(
            [version for version in self._current() if not version.endswith("batch")]
        )

    def parts_since(self, start_version: int = 0) -> set[int]:
        """Return the partitions affected by writes at or after ``start_version``."""
        versions = [
            version
            for version in self._current()
            if _parse_version_number(version) >= start_version
        ]
        for version in _filter_batch_versions(versions):
            if version not in self._touched:
                self._touched[version] = (
                    self._load([version]).agg(self._distinct_parts()).first()[0]
                )
        return {
            part
            for version in versions
            for part in self._touched.get(version) or self._parts_in(version)
        }

    def merge(self, rows: DataFrame) -> DataFrame:
        """Upsert a batch and return it as stored, with one row per key."""
        if len(_filter_batch_versions(self._current())) >= self.COMPACT_AFTER:
            self.compact()
        return self.append(self._output.resolve(rows))

    def last_touched(self) -> set[int]:
        """Return the partitions affected by the batch that was just merged."""
        return self.parts_since(self.next_version() - 1)

    def compact(self) -> None:
        """Compact pending batches, and partition any data that a batch job left unpartitioned."""
        current = self._current()
        batches = _filter_batch_versions(current)
        base_versions = [version for version in current if version not in batches]
        if not self._output.part:
            if batches:
                self.replace(self.read())
        elif not all(map(self._parts_in, base_versions)):
            if batches or not self.read().isEmpty():
                self.replace(self.read())
        elif batches:
            # Compaction needs a target partition even if all batches are empty.
            affected_parts = self.parts_since(_parse_version_number(batches[0])) or {
                max(self.parts_since())
            }
            kind = "whole" if affected_parts == self.parts_since() else "parts"
            self._supersede(self.read(parts=affected_parts), kind)

    def _distinct_parts(self) -> Column:
        return F.collect_set(self._output.part()).alias("parts")

    def _load_parts(
        self, versions: list[str], parts: Collection[int] | None
    ) -> DataFrame:
        rows = self._load(versions, parts) if versions else super().read()
        return (
            rows
            if parts is None
            else rows.filter(self._output.part().isin(sorted(parts)))
        )

    def _save(self, rows: DataFrame, version: str) -> None:
        output = self._output
        if not output.part:
            super()._save(rows, version)
        elif version.endswith("batch"):
            super()._save(
                rows.observe(observation := Observation(), self._distinct_parts()),
                version,
            )
            self._touched[version] = list(observation.get["parts"])
        else:
            partitioned_df = rows.withColumn(_PARTITION_COLUMN, output.part()).hint(
                "rebalance", _PARTITION_COLUMN
            )
            bloom_options = {
                f"parquet.bloom.filter.enabled#{column}": True
                for column in output.looked_up_by
            }
            options = bloom_options | {"parquet.bloom.filter.adaptive.enabled": True}
            sorted_df = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, *output.sort_by
            )
            super()._save(sorted_df, version, _PARTITION_COLUMN, **options)


def _parse_version_number(version: str) -> int:
    return int(_VERSION_PATTERN.match(version)["number"])


def _filter_batch_versions(versions: list[str]) -> list[str]:
    return [version for version in versions if version.endswith("batch")]
