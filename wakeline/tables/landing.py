"""The landing table, which holds extracted changes until they are merged and then retains them as history."""

from __future__ import annotations

from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnull

from wakeline.layout import MERGED_AT
from wakeline.operators.landing import pending, stamp
from wakeline.tables.fileset import FileSet
from wakeline.tables.table import (
    ROWS,
    ConcurrentUpdateError,
    Table,
    TableVersion,
    retry_on_conflict,
)


class Rewrite(NamedTuple):
    """A set of landing table files and their staged replacements.

    Attributes:
        replaced: The input files.
        settled: Replacement files that contain only merged rows.
        still_pending: Replacement files with rows for a later merge.
    """

    replaced: FileSet
    settled: FileSet
    still_pending: FileSet


class LandingTable(Table):
    """A table that tracks which paths contain only merged rows, so that runs never rescan its history."""

    def unsettled(self, version: TableVersion | None = None) -> FileSet:
        """Return the files that may contain pending rows. A merge reads and then marks only these files."""
        version = version or self.current()
        return version.rows.without(version.properties.get("settled_paths", ()))

    def mark_merged(self, input_files: FileSet, now: datetime) -> TableVersion:
        """Mark pending rows in ``input_files`` as merged. Rows appended since are in other files and stay pending."""
        return self.publish(self.stage_stamps(input_files, now))

    def stage_stamps(
        self, input_files: FileSet, now: datetime, condition: Column | None = None
    ) -> Rewrite:
        """Stage an uncommitted rewrite that marks pending rows as merged, restricted to ``condition`` if given."""
        affected_files, unaffected_files = input_files.split(pending)
        empty_fileset = input_files.only(())
        if not affected_files.paths:
            return Rewrite(input_files, unaffected_files, empty_fileset)
        marked_df = stamp(affected_files.read(), now, condition)
        if condition is None:
            return Rewrite(
                input_files, unaffected_files + self.stage(marked_df), empty_fileset
            )
        pending_files, merged_files = self.stage_apart(marked_df, isnull(MERGED_AT))
        return Rewrite(input_files, unaffected_files + merged_files, pending_files)

    def publish(self, rewrite: Rewrite, **properties: Any) -> TableVersion:
        """Commit a rewrite, replacing its input files while preserving concurrent appends."""
        replaced_paths = rewrite.replaced.paths

        def try_publish() -> TableVersion:
            base = self.current()
            if not set(replaced_paths) <= set(base.rows.paths):
                raise ConcurrentUpdateError(f"{self.path} was rewritten by another job")
            appended_files = self.unsettled(base).without(replaced_paths)
            merged_files = (
                base.rows.without(replaced_paths + appended_files.paths)
                + rewrite.settled
            )
            all_files = merged_files + rewrite.still_pending + appended_files
            return self.commit(
                base, {ROWS: all_files}, settled_paths=merged_files.paths, **properties
            )

        return retry_on_conflict(try_publish)
