"""A table part that every micro-batch appends to, using tiered compaction to keep per-batch cost stable."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wakeline.files import iter_path_and_ancestors
from wakeline.functions.lsn import MIN_LSN, MAX_LSN, format_lsn
from wakeline.layout import LOG_ORDER
from wakeline.settings import APPLIED_FOLDERS
from wakeline.streaming.feeds import LsnRange
from wakeline.tables.fileset import FileSet
from wakeline.tables.table import Table, TableVersion

FULL_LSN_RANGE = MIN_LSN, MAX_LSN


class Page(NamedTuple):
    """The files from one or more batches, with their LSN range and compaction level."""

    paths: Sequence[str]
    first: str
    last: str
    level: int = 0


def _cluster_by_position(rows: DataFrame) -> DataFrame:
    sort_columns = [name for name in LOG_ORDER if name in rows.columns]
    return rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


@dataclass(frozen=True)
class Ledger:
    """Appends one page per batch and compacts pages of the same level into a single page of the next level.

    Both the page count and write amplification grow logarithmically with the number of batches.
    A batch reads only the pages that overlap its LSN range. Entries never expire.
    """

    table: Table
    part: str
    files: FileSet
    pages: Sequence[Page]

    @classmethod
    def open(
        cls, table: Table, version: TableVersion, part: str, schema: StructType
    ) -> Ledger:
        """Open a part of ``version`` as a ledger. Files written by other jobs have no page and are never pruned."""
        files = table.part(version, part, schema)
        pages = (Page(*page) for page in version.properties.get(f"{part}_pages", ()))
        live_paths = set(files.paths)
        return cls(
            table,
            part,
            files,
            [page for page in pages if live_paths.issuperset(page.paths)],
        )

    def reaching(self, lsn_range: LsnRange) -> FileSet:
        """Return the files that may contain an LSN within ``lsn_range``."""
        from_lsn, to_lsn = map(format_lsn, lsn_range)
        pruned_pages = (
            page for page in self.pages if page.last < from_lsn or to_lsn < page.first
        )
        return self.files.without(path for page in pruned_pages for path in page.paths)

    def take_out(
        self, lsn_range: LsnRange, filter_affected: Callable[[DataFrame], DataFrame]
    ) -> tuple[FileSet, Ledger]:
        """Return the files with affected rows and a ledger without them. Affected rows must be within ``lsn_range``."""
        candidate_files = self.reaching(lsn_range)
        affected_files, unchanged_files = candidate_files.split(filter_affected)
        remaining_files = self.files.without(candidate_files.paths) + unchanged_files

        def trim_page(page: Page) -> Page:
            page_paths = set(page.paths)
            return page._replace(
                paths=[
                    path
                    for path in remaining_files.paths
                    if not page_paths.isdisjoint(iter_path_and_ancestors(path))
                ]
            )

        return affected_files, replace(
            self,
            files=remaining_files,
            pages=[page for page in map(trim_page, self.pages) if page.paths],
        )

    def extend(
        self,
        new_files: FileSet,
        lsn_range: LsnRange = FULL_LSN_RANGE,
        tidy: Callable[[DataFrame], DataFrame] = _cluster_by_position,
    ) -> Ledger:
        """Return a ledger with one batch's staged files appended. ``tidy`` transforms rows during compaction."""
        if not new_files.paths:
            return self
        files = self.files + new_files
        pages = [*self.pages, Page(new_files.paths, *map(format_lsn, lsn_range))]
        merge_factor = max(APPLIED_FOLDERS.of(files.spark), 2)
        while (
            len(pages) >= merge_factor and pages[-merge_factor].level == pages[-1].level
        ):
            paths, min_lsns, max_lsns, levels = zip(*pages[-merge_factor:])
            input_files = files.only(
                path for page_paths in paths for path in page_paths
            )
            compacted_files = self.table.stage(tidy(input_files.read()))
            files = files.without(input_files.paths) + compacted_files
            pages[-merge_factor:] = [
                Page(compacted_files.paths, min(min_lsns), max(max_lsns), levels[0] + 1)
            ]
        return replace(self, files=files, pages=pages)


def commit_ledgers(
    base: TableVersion, *ledgers: Ledger, **other_parts: FileSet
) -> TableVersion:
    """Atomically commit one table's ledgers together with any other parts."""
    parts = {ledger.part: ledger.files for ledger in ledgers}
    pages = {f"{ledger.part}_pages": ledger.pages for ledger in ledgers}
    return ledgers[0].table.commit(base, parts | other_parts, **pages)
