"""A versioned Parquet table with atomic commits.

Spark cannot update Parquet in place, and overwriting a directory is not atomic. A job therefore
writes new rows to a new directory, then publishes a small numbered manifest listing the paths
that now make up the table. Readers use the highest-numbered manifest. Files are immutable,
so a failed job leaves the table unchanged and earlier versions stay readable.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from wakeline.files import HadoopFileSystem, iter_path_and_ancestors
from wakeline.runtime import as_schema
from wakeline.tables.buckets import BucketSpec
from wakeline.tables.fileset import FileSet
from wakeline.tables.views import create_or_replace_view

# The part that holds the table's data. Other parts hold state that must be committed atomically with it.
ROWS = "rows"

MAX_COMMIT_ATTEMPTS = 10

# The table property naming the view to refresh on every commit.
SQL_NAME = "sql_name"

# The partition column that splits one write into separate directories, and the flags that sum to its value.
_SIDE_PREFIX = "side_"
_NOT_MET, _MET, _VOLATILE = 0, 1, 2

Result = TypeVar("Result")


class ConcurrentUpdateError(RuntimeError):
    """Another writer changed the table after it was read."""


def retry_on_conflict(operation: Callable[[], Result]) -> Result:
    """Run a read-and-commit operation, retrying if it conflicts with a concurrent writer."""
    for _ in range(MAX_COMMIT_ATTEMPTS - 1):
        try:
            return operation()
        except ConcurrentUpdateError:
            continue
    return operation()


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 represents a table that has not been written yet."""

    number: int = 0
    parts: Mapping[str, FileSet] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        """Whether the table exists as of this version."""
        return self.number > 0

    @property
    def rows(self) -> FileSet:
        """The table's data files."""
        if ROWS not in self.parts:
            raise LookupError("the table has not been written yet")
        return self.parts[ROWS]


class Table:
    """A versioned table stored at ``path``. If ``schema`` is given, it reads as empty until the first write.

    Tables that share a ``files`` instance also share its record of the directories they have written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        files: HadoopFileSystem | None = None,
    ) -> None:
        self.spark = spark
        self._files = files or HadoopFileSystem(spark)
        self.path = self._files.qualified(path)
        self._unwritten = TableVersion(
            parts={} if schema is None else {ROWS: FileSet(spark, schema)}
        )
        self._newest_seen: TableVersion | None = None

    def current(self) -> TableVersion:
        """Return the latest version. Only the first call lists manifests; later calls probe for the next number."""
        version = self._newest_seen
        if version is None:
            manifest_path = self._files.last_matching(f"{self.path}/versions/*.json")
            version = self._load(manifest_path) if manifest_path else self._unwritten
        while self._files.exists(self._version_path(version.number + 1)):
            version = self.version(version.number + 1)
        self._newest_seen = version
        return version

    def version(self, number: int) -> TableVersion:
        """Return the snapshot with the given version number."""
        return self._load(self._version_path(number)) if number else self._unwritten

    def read(self) -> DataFrame:
        """Read the latest version. Later commits do not affect the returned DataFrame."""
        return self.current().rows.read()

    def part(self, version: TableVersion, name: str, schema: StructType) -> FileSet:
        """Return the named part of ``version``, or an empty file set with ``schema`` if it does not exist yet."""
        return version.parts.get(name) or FileSet(self.spark, schema)

    def stage(self, df: DataFrame) -> FileSet:
        """Write ``df`` to a new directory that is invisible to readers until it is committed."""
        return FileSet(self.spark, df.schema, (self._write(df.write),))

    def stage_buckets(self, df: DataFrame, buckets: BucketSpec) -> FileSet:
        """Stage ``df`` as bucketed files. It must already have one bucket per partition."""
        directory = self._new_folder()
        buckets.write(df, directory)
        return FileSet(self.spark, df.schema, (directory,), buckets)

    def stage_apart(
        self, df: DataFrame, condition: Column, volatile: Column | None = None
    ) -> tuple[FileSet, FileSet]:
        """Stage ``df`` in one pass, returning separate file sets for rows that match ``condition`` and the rest.

        Within each set, rows matching ``volatile`` are likely to change again and go to separate files,
        so that rewriting them does not rewrite the stable rows.
        """
        partition_expr = when(condition, _MET).otherwise(_NOT_MET)
        if volatile is not None:
            partition_expr += when(volatile, _VOLATILE).otherwise(0)
        directory = self._write(
            df.withColumn(_SIDE_PREFIX, partition_expr).write.partitionBy(_SIDE_PREFIX)
        )

        def get_partition_files(flag: int) -> FileSet:
            paths = (
                f"{directory}/{_SIDE_PREFIX}={flag}",
                f"{directory}/{_SIDE_PREFIX}={flag + _VOLATILE}",
            )
            return FileSet(
                self.spark, df.schema, tuple(filter(self._files.exists, paths))
            )

        return get_partition_files(_MET), get_partition_files(_NOT_MET)

    def restage(
        self,
        files: FileSet,
        affected: Callable[[DataFrame], DataFrame],
        change: Callable[[DataFrame], DataFrame],
    ) -> FileSet:
        """Rewrite files containing ``affected`` rows using ``change``, and return them with the unaffected files."""
        affected_files, unaffected_files = files.split(affected)
        return unaffected_files + self.stage(change(affected_files.read()))

    def commit(
        self, base: TableVersion, parts: Mapping[str, FileSet], **properties: Any
    ) -> TableVersion:
        """Commit the version after ``base``, raising ``ConcurrentUpdateError`` if another writer already has.

        Omitted parts and ``properties`` are inherited from ``base``. A job can therefore checkpoint
        its progress atomically with its data.
        """
        version = TableVersion(
            base.number + 1, {**base.parts, **parts}, {**base.properties, **properties}
        )
        serialized_parts = {
            name: {
                "schema": part.schema.jsonValue(),
                "paths": part.paths,
                "buckets": part.buckets,
            }
            for name, part in version.parts.items()
        }
        manifest = {
            "number": version.number,
            "parts": serialized_parts,
            "properties": version.properties,
        }
        if not self._files.publish_text(
            self._version_path(version.number), json.dumps(manifest)
        ):
            raise ConcurrentUpdateError(
                f"{self.path} has changed since version {base.number}"
            )
        if version.properties.get(SQL_NAME):
            create_or_replace_view(version.properties[SQL_NAME], self.current().rows)
        return version

    def expose_as(self, view_name: str) -> None:
        """Expose the table as a view that tracks its latest version. Repeated calls only refresh the view."""
        base = self.current()
        create_or_replace_view(view_name, base.rows)
        if base.properties.get(SQL_NAME) != view_name:
            self.commit(base, {}, **{SQL_NAME: view_name})

    def create_if_missing(self, schema: StructType | str) -> None:
        """Create an empty table if none exists, so that it can be read before any data arrives."""
        base = self.current()
        if not base.exists:
            self.commit(base, {ROWS: FileSet(self.spark, as_schema(schema))})

    def adopt(self, path: str, schema: StructType) -> TableVersion:
        """Create the table from an existing Parquet file or directory, which is never copied or modified."""
        if self._files.last_matching(f"{path}/*=*"):
            raise ValueError(
                f"{path} keeps columns in its folder names, so it has to be copied with overwrite"
            )
        return self.commit(
            TableVersion(),
            {ROWS: FileSet(self.spark, schema, (self._files.qualified(path),))},
        )

    def overwrite(self, df: DataFrame, **properties: Any) -> TableVersion:
        """Create the table, or replace all of its parts and properties except for the view name."""
        base = self.current()
        view_properties = {
            name: value for name, value in base.properties.items() if name == SQL_NAME
        }
        return self.commit(
            TableVersion(base.number, properties=view_properties),
            {ROWS: self.stage(df)},
            **properties,
        )

    def append(self, df: DataFrame) -> TableVersion:
        """Append rows, creating the table if it does not exist."""
        return self.append_staged(self.stage(df))

    def append_staged(self, staged: FileSet, **properties: Any) -> TableVersion:
        """Append staged files. Concurrent appends are compatible, so a commit conflict is retried."""

        def try_append() -> TableVersion:
            base = self.current()
            existing = self.part(base, ROWS, staged.schema)
            if not existing.fits(staged.schema):
                raise ValueError(
                    f"{self.path} holds {existing.schema.simpleString()}, not {staged.schema.simpleString()}"
                )
            return self.commit(base, {ROWS: existing + staged}, **properties)

        return retry_on_conflict(try_append)

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories unreferenced by the last ``keep_versions`` versions, for a retention job to delete.

        Call this only while no job is writing to the table, since staged directories are listed too.
        """
        latest = self.current().number
        retained_versions = (
            self.version(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        paths = {
            path
            for version in retained_versions
            for part in version.parts.values()
            for path in part.paths
        }
        referenced = {
            ancestor for path in paths for ancestor in iter_path_and_ancestors(path)
        }
        return [
            directory
            for directory in self._files.matching(f"{self.path}/data/*")
            if directory not in referenced
        ]

    def free_space(self) -> list[str]:
        """Delete the ``superseded_folders`` written by this run and return the remaining ones.

        Earlier versions that reference a deleted directory become unreadable.
        """
        return self._files.remove_own(self.superseded_folders())

    def _new_folder(self) -> str:
        return self._files.new_folder(f"{self.path}/data", "write")

    def _write(self, writer: DataFrameWriter) -> str:
        directory = self._new_folder()
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(directory)
        return directory

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _load(self, path: str) -> TableVersion:
        manifest = json.loads(self._files.read_text(path))
        parts = {
            name: self._load_part(**part) for name, part in manifest["parts"].items()
        }
        return TableVersion(manifest["number"], parts, manifest["properties"])

    def _load_part(
        self, schema: dict, paths: list[str], buckets: list | None = None
    ) -> FileSet:
        return FileSet(
            self.spark,
            StructType.fromJson(schema),
            tuple(paths),
            buckets and BucketSpec(*buckets),
        )
