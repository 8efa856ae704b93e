"""Versioned outputs that make jobs safe to interrupt and rerun.

Each write goes to a new numbered subdirectory and is committed by its ``_SUCCESS`` marker. Readers
therefore never see a partial write, even on stores without atomic rename. Nothing is overwritten
or deleted. Each output supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, regexp_extract
from pyspark.sql.types import BooleanType, StructField, StructType

from shopscout.sources import files
from shopscout.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

FULL, APPEND, MERGE = "full", "append", "merge"

# Reads combine all writes since the last full snapshot. This many writes of one kind trigger compaction.
WRITES_BEFORE_COMPACTION = {MERGE: 50, APPEND: 1000}

_SUCCESS_MARKER = "_SUCCESS"
_TOMBSTONE_COLUMN = "_removed"
_VERSION_NAME_PATTERN = re.compile(
    rf"(?P<number>\d{{10}})-(?P<kind>{FULL}|{APPEND}|{MERGE})(?:-(?P<batch>.+))?"
)


class Version(NamedTuple):
    """Metadata for a single write."""

    path: str
    kind: str
    batch: str | None


class VersionedFolder:
    """A directory of versioned writes in any format, such as text exports or saved models."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._begun: dict[int, Version] = {}
        self._finished: set[int] = set()

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        self._catch_up()
        for number in self._begun.keys() - self._finished:
            if files.exists(
                self.spark, files.join_path(self._begun[number].path, _SUCCESS_MARKER)
            ):
                self._finished.add(number)
        return [
            version
            for number, version in self._begun.items()
            if number in self._finished
        ]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[-1].path

    def publish(
        self,
        write_fn: Callable[[str], object],
        kind: str = FULL,
        batch: str | None = None,
    ) -> str:
        """Write the next version with ``write_fn``, commit it and return its path."""
        path = files.join_path(
            self.path,
            f"{self._catch_up():010d}-{kind}" + (f"-{batch}" if batch else ""),
        )
        write_fn(path)
        files.touch(self.spark, files.join_path(path, _SUCCESS_MARKER))
        logger.info("wrote %s", path)
        return path

    def _catch_up(self) -> int:
        """Incrementally discover new versions, committed or not, and return the next version number."""
        while True:
            next_number = max(self._begun, default=0) + 1
            names = files.list_names(
                self.spark, self.path, f"{next_number:010d}-*" if self._begun else "*"
            )
            matches = [
                match for match in map(_VERSION_NAME_PATTERN.fullmatch, names) if match
            ]
            if not matches:
                return next_number
            for match in matches:
                version = Version(
                    files.join_path(self.path, match[0]), match["kind"], match["batch"]
                )
                self._begun[int(match["number"])] = version


class StoredTable:
    """A versioned Parquet table that supports replace, append and upsert by key.

    A merge stores only the changed keys. A write with a ``batch`` ID is committed at most once, so
    micro-batch replays are idempotent. If ``columns`` gives a DDL schema, such as
    ``"id bigint, name string"``, the table reads as empty until its first write. Full snapshots are
    sorted by ``cluster_by``, so a filter on the first clustering column skips most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        columns: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.cluster_by = list(cluster_by)
        self.folder = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(columns) if columns else None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.folder.versions())

    def holds(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed."""
        return any(version.batch == batch for version in self.folder.versions())

    def seed(self, get_initial_df: Callable[[], DataFrame]) -> StoredTable:
        """Initialize the table from ``get_initial_df`` if it does not exist yet."""
        return self if self.exists() else self.replace(get_initial_df())

    def replace(self, df: DataFrame) -> StoredTable:
        """Replace the table contents by writing ``df`` as a new full snapshot."""
        if self.cluster_by:
            df = df.repartitionByRange(*self.cluster_by).sortWithinPartitions(
                *self.cluster_by
            )
        return self._write(df, FULL, None)

    def append(self, df: DataFrame, batch: str | None = None) -> StoredTable:
        """Append rows. For a keyed table, their keys must not already exist."""
        return self._write(df, APPEND, batch)

    def merge(
        self, df: DataFrame, covering: DataFrame | None = None, batch: str | None = None
    ) -> StoredTable:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Keys present in ``covering`` but not in ``df`` are deleted.
        """
        if not self.keys:
            raise ValueError(f"{self.folder.path} has no keys to merge by")
        changes = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if covering is not None:
            tombstones = covering.select(*self.keys, lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._write(changes, MERGE, batch)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state ``before`` a batch. Later writes do not affect the result."""
        versions = self._current(before)
        if not versions:
            if self._schema is None:
                raise FileNotFoundError(
                    f"nothing has been written to {self.folder.path}"
                )
            return self.spark.createDataFrame([], self._schema).limit(0)
        if all(version.kind != MERGE for version in versions):
            return self._scan(versions).drop(_TOMBSTONE_COLUMN)

        if not self.keys:
            raise ValueError(
                f"{self.folder.path} has been merged into, so reading it needs its keys"
            )
        incremental_versions = [version for version in versions if version.kind != FULL]
        changes = self._scan(incremental_versions)
        latest_changes = (
            changes if len(incremental_versions) == 1 else self._newest(changes)
        )
        df = latest_changes.filter(~col(_TOMBSTONE_COLUMN).eqNullSafe(True))
        if versions[0].kind == FULL:
            df = df.unionByName(
                self._scan(versions[:1]).join(changes, self.keys, "left_anti")
            )
        return df.drop(_TOMBSTONE_COLUMN)

    def written_by(self, batch: str) -> DataFrame:
        """Return the rows appended or upserted by ``batch``."""
        batch_df = self._scan(
            [version for version in self.folder.versions() if version.batch == batch]
        )
        return batch_df.filter(~col(_TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
            _TOMBSTONE_COLUMN
        )

    def _current(self, before: str | None = None) -> list[Version]:
        """Return the latest full snapshot and subsequent versions, optionally stopping ``before`` a batch."""
        active_versions: list[Version] = []
        for version in self.folder.versions():
            if before is not None and version.batch == before:
                break
            if version.kind == FULL:
                active_versions.clear()
            active_versions.append(version)
        return active_versions

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_number = regexp_extract(
            "_metadata.file_path", r"/(\d+)-[^/]+/[^/]+$", 1
        )
        versioned_changes = changes.withColumn("_version", version_number)
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return (
            versioned_changes.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_version", "_age")
        )

    def _columns(self) -> StructType:
        if self._schema is None:
            self._schema = (
                self.spark.read.parquet(self._current()[0].path)
                .drop(_TOMBSTONE_COLUMN)
                .schema
            )
        return self._schema

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = StructType(
            [*self._columns(), StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, df: DataFrame, kind: str, batch: str | None) -> StoredTable:
        if batch is not None and self.holds(batch):
            return self
        if (
            kind != FULL
            and sum(version.kind == kind for version in self._current())
            >= WRITES_BEFORE_COMPACTION[kind]
        ):
            self.replace(self.read())
        schema = StructType(
            [field for field in df.schema if field.name != _TOMBSTONE_COLUMN]
        )
        defines_schema = kind == FULL or (self._schema is None and not self.exists())
        if not defines_schema and _get_field_types(schema) != _get_field_types(
            self._columns()
        ):
            raise ValueError(
                f"{self.folder.path} has the columns {_get_field_types(self._columns())}, not {_get_field_types(schema)}"
            )
        self.folder.publish(df.write.parquet, kind, batch)
        if defines_schema:
            self._schema = schema
        return self


class Outputs:
    """A job's output directory. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = str(out_dir) if out_dir else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return files.join_path(self.root, name)

    def table(
        self,
        name: str,
        *keys: str,
        columns: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return the named output as a ``StoredTable``."""
        return StoredTable(self.spark, self.path(name), keys, columns, cluster_by)

    def folder(self, name: str) -> VersionedFolder:
        """Return the named output as a ``VersionedFolder``."""
        return VersionedFolder(self.spark, self.path(name))


def _get_field_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
