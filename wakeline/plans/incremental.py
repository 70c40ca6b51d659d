"""The three steps of an incremental run: land the net changes, merge them, and mark them as merged.

Each step commits its progress atomically with its rows and reads its input from the previous
step's commit, so an interrupted run can be resumed from table state alone.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from wakeline.functions.lsn import format_lsn, parse_lsn
from wakeline.functions.names import exclude_names
from wakeline.layout import landing_schema
from wakeline.operators.changes import to_landing_rows
from wakeline.operators.landing import pending, select_changes_to_merge
from wakeline.operators.merge import MergeRule, change_counts
from wakeline.plans.merging import stage_merge, merged_rows_condition
from wakeline.runtime import materialized, run_concurrently, union_all
from wakeline.sources.source import Source, read_net_changes
from wakeline.tables.landing import LandingTable, Rewrite
from wakeline.tables.table import ROWS, TableVersion
from wakeline.tables.warehouse import Warehouse


class Step(IntEnum):
    """The last step that a run has completed."""

    LOCKED = 0
    LANDED = 1
    MERGED = 2
    MARKED = 3
    RELEASED = 4


class LandedBatch(NamedTuple):
    """Metadata for a batch appended to the landing table, stored in its ``last_batch`` property.

    Attributes:
        folder: The batch's data directory. It is unique, so it also serves as the batch ID.
        from_lsn: The first LSN read, as a string.
        to_lsn: The last LSN read, as a string.
        changes: The number of rows, one per changed key.
        deletes: The number of those rows that are deletes.
    """

    folder: str
    from_lsn: str
    to_lsn: str
    changes: int
    deletes: int


class MergeRecord(NamedTuple):
    """Metadata for a merge into the replica, stored in its ``last_merge`` property.

    Attributes:
        batch: The folder of the run's ``LandedBatch``.
        landing_version: The landing table version whose pending rows were merged.
        inserted: The number of changes inserted as new rows.
        inserted_deletes: The number of those that were deletes, which only the literal rule inserts.
        replica_rows: The replica's row count after the merge.
    """

    batch: str
    landing_version: int
    inserted: int
    inserted_deletes: int
    replica_rows: int | None = None

    @classmethod
    def of(cls, replica_version: TableVersion) -> MergeRecord | None:
        """Return the last merge recorded on a replica version, or None if there is none."""
        last_merge = replica_version.properties.get("last_merge")
        return cls(**last_merge) if last_merge else None


def land_changes(
    source: Source, landing: LandingTable, from_lsn: bytes, to_lsn: bytes
) -> LandedBatch:
    """Append the latest change per key in an LSN range to the landing table as pending rows.

    Both bounds are inclusive, so the transaction at a stored LSN is reread and none can be skipped.
    Landing columns that no longer exist in the source are filled with nulls.
    """
    landing_df = to_landing_rows(
        read_net_changes(source, from_lsn, to_lsn), source.spec
    )
    if existing_files := landing.current().parts.get(ROWS):
        landing_df = union_all([existing_files.only(()).read(), landing_df])
    metrics = Observation()
    staged_files = landing.stage(landing_df.observe(metrics, *change_counts()))
    batch = LandedBatch(
        staged_files.paths[0], format_lsn(from_lsn), format_lsn(to_lsn), **metrics.get
    )
    landing.append_staged(staged_files, last_batch=batch._asdict())
    return batch


class IncrementalRun:
    """An incremental run for one destination. The caller must hold the destination's lock."""

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        destination: str,
        rule: MergeRule,
        clock: Callable[[], datetime],
    ) -> None:
        self.replica = warehouse.replica(destination)
        self.landing = warehouse.landing(
            destination, landing_schema(self.replica.current().rows.schema)
        )
        self._source = source
        self._rule = rule
        self._clock = clock

    def run(
        self, from_lsn: bytes, to_lsn: bytes, until: Step = Step.MARKED
    ) -> LandedBatch:
        """Start a new run. Rows left pending by an earlier run are merged along with the new ones."""
        batch = land_changes(self._source, self.landing, from_lsn, to_lsn)
        self.finish(batch, Step.LANDED, until)
        return batch

    def unfinished(self, synced_lsn: bytes) -> tuple[LandedBatch, Step] | None:
        """Return the batch and last completed step of a run that started at ``synced_lsn`` but never advanced it."""
        properties = self.landing.current().properties
        if "last_batch" not in properties:
            return None
        batch = LandedBatch(**properties["last_batch"])
        if not parse_lsn(batch.from_lsn) == synced_lsn < parse_lsn(batch.to_lsn):
            return None
        if properties.get("last_marked") == batch.folder:
            return batch, Step.MARKED
        if batch.folder not in self.landing.unsettled().paths:
            return None
        last_merge = MergeRecord.of(self.replica.current())
        return batch, (
            Step.MERGED
            if last_merge and last_merge.batch == batch.folder
            else Step.LANDED
        )

    def finish(
        self, batch: LandedBatch, last_step: Step, until: Step = Step.MARKED
    ) -> None:
        """Run the steps after ``last_step``, up to and including ``until``.

        The landing rows' merge timestamps are staged concurrently with the merge, but published after it.
        """
        should_merge = last_step < Step.MERGED <= until
        should_mark = last_step < Step.MARKED <= until
        if should_merge and should_mark:
            landing_version = self.landing.current()
            _, rewrite = run_concurrently(
                self.landing.spark,
                lambda: self._merge(batch, landing_version),
                lambda: self._stamp(landing_version),
            )
            self.landing.publish(rewrite, last_marked=batch.folder)
        elif should_merge:
            self._merge(batch, self.landing.current())
        elif should_mark:
            landing_version = self.landing.version(
                MergeRecord.of(self.replica.current()).landing_version
            )
            self.landing.publish(self._stamp(landing_version), last_marked=batch.folder)

    def _merge(self, batch: LandedBatch, landing_version: TableVersion) -> None:
        base = self.replica.current()
        spec = self._source.spec
        insert_metrics = Observation()
        write_metrics = Observation()
        with self._winners(batch, landing_version) as pending_df:
            changes_df = pending_df.drop(
                *exclude_names(base.rows.schema.names, *spec.columns)
            )
            merged_files = stage_merge(
                self.replica,
                base.rows,
                changes_df,
                spec.keys,
                self._rule,
                insert_metrics,
                write_metrics,
            )
        untouched_files = merged_files.only(merged_files.paths[:-1])
        row_count = write_metrics.get["rows"] + (
            untouched_files.read().count() if untouched_files.paths else 0
        )
        record = MergeRecord(
            batch.folder,
            landing_version.number,
            insert_metrics.get["changes"],
            insert_metrics.get["deletes"],
            row_count,
        )
        self.replica.commit(
            base, {ROWS: merged_files}, lsn=batch.to_lsn, last_merge=record._asdict()
        )

    def _winners(
        self, batch: LandedBatch, landing_version: TableVersion
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the changes to merge.

        Keys are unique within a batch, so deduplication is only needed if other rows are also pending.
        """
        pending_files = self.landing.unsettled(landing_version)
        batch_df = pending_files.only([batch.folder]).read()
        earlier_files = pending_files.without([batch.folder])
        if not earlier_files.paths:
            return nullcontext(batch_df)
        return materialized(
            select_changes_to_merge(
                pending(earlier_files.read()),
                self._source.spec.keys,
                self._rule,
                batch_df,
            )
        )

    def _stamp(self, landing_version: TableVersion) -> Rewrite:
        return self.landing.stage_stamps(
            self.landing.unsettled(landing_version),
            self._clock(),
            merged_rows_condition(self._rule),
        )
