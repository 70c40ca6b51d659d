"""Backend-independent interfaces for source tables and databases."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.lsn import MIN_LSN, collect_lsn, format_lsn
from wakeline.functions.names import quote_all
from wakeline.layout import CAPTURE_PREFIX, DEFAULT_SCHEMA, LOG_ORDER
from wakeline.operators.catalog import Catalog
from wakeline.operators.changes import (
    between,
    high_water_mark,
    net_changes_with_commit_time,
)
from wakeline.spec import TableSpec, UnsupportedTable


class Source(Protocol):
    """A table, its change log and the commit records of its database, all in source types."""

    @property
    def spec(self) -> TableSpec:
        """The table's columns and primary key."""

    def snapshot(self) -> DataFrame:
        """Return all rows of the table."""

    def changes(self, from_lsn: bytes, to_lsn: bytes) -> DataFrame:
        """Return ``start_lsn``, ``seqval``, ``operation`` and the table's columns for an inclusive LSN range.

        Source columns that collide with these three metadata columns are aliased; see ``as_log_rows``.
        """

    def net_changes(self, from_lsn: bytes, to_lsn: bytes) -> DataFrame:
        """Return the latest change per key in an inclusive LSN range, with its commit time."""

    def commits(self, from_lsn: bytes, to_lsn: bytes) -> DataFrame:
        """Return ``start_lsn`` and ``tran_end_time`` for transactions in an inclusive LSN range."""

    def high_water_mark(self) -> bytes | None:
        """Return the database's latest committed LSN."""

    def log_start(self) -> bytes | None:
        """Return the oldest LSN the database retains."""


class SourceDatabase(Protocol):
    """A database whose tables can be opened as sources."""

    @property
    def name(self) -> str:
        """The database name used in the control table."""

    def catalog(self) -> Catalog:
        """Return the catalog of all tables, columns, keys and types in the database."""

    def commits(self) -> DataFrame:
        """Return ``start_lsn`` and ``tran_end_time`` for all transactions retained in the log."""

    def has_rows(self, table_name: Column) -> Column:
        """Return a predicate matching the names of readable tables in the catalog."""

    def rows(self, table: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
        """Read a small table as is, whether or not it can be replicated."""

    def table(self, table: str, schema: str = DEFAULT_SCHEMA) -> Source:
        """Open a table, looking up its columns and primary key in the catalog."""

    def open(self, spec: TableSpec, schema: str = DEFAULT_SCHEMA) -> Source:
        """Open a table from an existing spec."""


def require_max_lsn(source: Source) -> bytes:
    """Return the high-water mark for a run. Raise if there is none, as there would be no LSN to resume from."""
    max_lsn = source.high_water_mark()
    if max_lsn is None:
        raise LookupError(
            f"{source.spec.database} has no commit records; is change capture switched on?"
        )
    return max_lsn


def read_net_changes(source: Source, from_lsn: bytes, to_lsn: bytes) -> DataFrame:
    """Read the latest change per key in an LSN range, with its commit time."""
    source.spec.require_mergeable()
    return source.net_changes(from_lsn, to_lsn)


def require_lsn_retained(source: Source, lsn: bytes) -> None:
    """Raise if ``lsn`` is older than the retained log, since resuming from it would silently skip changes.

    ``MIN_LSN`` is always accepted and requests all available changes.
    """
    if MIN_LSN < lsn < (source.log_start() or MIN_LSN):
        raise UnsupportedTable(
            f"{source.spec.name} needs a full load: the log starts after {format_lsn(lsn)}"
        )


def as_log_rows(cdc_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the ``LOG_ORDER`` columns without their CDC prefix and the source columns under their ``in_log`` names."""
    prefix = CAPTURE_PREFIX if f"{CAPTURE_PREFIX}start_lsn" in cdc_df.columns else ""
    if spec.log_aliases and not prefix:
        raise UnsupportedTable(
            f"{spec.name}: with the columns {[*spec.log_aliases]}, the log's own need their prefix"
        )
    selected_df = cdc_df.select(
        *quote_all([*(prefix + name for name in LOG_ORDER), *spec.columns])
    )
    return selected_df.toDF(*LOG_ORDER, *spec.in_log(spec.columns))


@dataclass(frozen=True)
class FrameSource:
    """A ``Source`` whose table, change log and commit records are DataFrames, such as Parquet extracts."""

    spec: TableSpec
    rows: DataFrame
    log: DataFrame
    commit_records: DataFrame

    def snapshot(self) -> DataFrame:
        """Return all rows of the table."""
        return self.rows

    def changes(self, from_lsn: bytes, to_lsn: bytes) -> DataFrame:
        """Return the changes in an LSN range, pushing the range filter down to the scan."""
        return between(as_log_rows(self.log, self.spec), from_lsn, to_lsn)

    def net_changes(self, from_lsn: bytes, to_lsn: bytes) -> DataFrame:
        """Return the latest change per key in an LSN range, with its commit time."""
        keys = self.spec.in_log(self.spec.keys)
        return net_changes_with_commit_time(
            self.changes(from_lsn, to_lsn), self.commits(from_lsn, to_lsn), keys
        )

    def commits(self, from_lsn: bytes, to_lsn: bytes) -> DataFrame:
        """Return the commit records in an LSN range."""
        return between(self.commit_records, from_lsn, to_lsn)

    def high_water_mark(self) -> bytes | None:
        """Return the maximum LSN in the commit records."""
        return high_water_mark(self.commit_records)

    def log_start(self) -> bytes | None:
        """Return the minimum LSN in the commit records."""
        return collect_lsn(self.commit_records, F.min("start_lsn"))
