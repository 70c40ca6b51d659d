"""A collection of Parquet files and directories that are read as one table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wakeline.files import HadoopFileSystem, uri_to_path, iter_path_and_ancestors
from wakeline.runtime import create_empty_df
from wakeline.settings import REWRITE_WHOLE_BYTES
from wakeline.tables.buckets import BucketSpec

_FILE_COLUMN = "_file"


@dataclass(frozen=True)
class FileSet:
    """A set of immutable files, so every read returns the same rows. Only a single directory can have ``buckets``."""

    spark: SparkSession
    schema: StructType
    paths: tuple[str, ...] = ()
    buckets: BucketSpec | None = None

    def __add__(self, other: FileSet) -> FileSet:
        return self.only(self.paths + other.paths)

    def read(self) -> DataFrame:
        """Read all files, returning only the columns in ``schema``."""
        if not self.paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.paths)

    def fits(self, schema: StructType) -> bool:
        """Return whether ``schema`` has the same column names and types, in the same order."""
        return self.schema.simpleString() == schema.simpleString()

    def only(self, paths: Iterable[str]) -> FileSet:
        """Return a file set with the given paths and the same schema."""
        return replace(self, paths=tuple(paths), buckets=None)

    def without(self, paths: Iterable[str]) -> FileSet:
        """Return a file set that excludes the given paths."""
        excluded_paths = set(paths)
        return self.only(path for path in self.paths if path not in excluded_paths)

    def size(self) -> int:
        """Return the total size of the files in bytes."""
        return sum(map(HadoopFileSystem(self.spark).size, self.paths))

    @cached_property
    def is_large(self) -> bool:
        """Whether the set is large enough to justify finding the affected files instead of doing a full rewrite."""
        return HadoopFileSystem(self.spark).larger_than(
            self.paths, REWRITE_WHOLE_BYTES.of(self.spark)
        )

    def split(
        self, filter_affected: Callable[[DataFrame], DataFrame]
    ) -> tuple[FileSet, FileSet]:
        """Return the files to rewrite and the files to leave unchanged.

        ``filter_affected`` selects the rows that will change. Only the columns it needs
        are scanned, and only file paths are collected to the driver.
        """
        if not self.is_large:
            return self, self.only(())
        df = self.read()
        paths_df = (
            filter_affected(df.withColumn(_FILE_COLUMN, col("_metadata.file_path")))
            .select(_FILE_COLUMN)
            .distinct()
        )
        affected_paths = {uri_to_path(row[_FILE_COLUMN]) for row in paths_df.collect()}
        unaffected = self.without(
            ancestor
            for path in affected_paths
            for ancestor in iter_path_and_ancestors(path)
        )
        siblings = {
            uri_to_path(uri)
            for uri in self.without(unaffected.paths).read().inputFiles()
        } - affected_paths
        return self.only(sorted(affected_paths)), unaffected + self.only(
            sorted(siblings)
        )
