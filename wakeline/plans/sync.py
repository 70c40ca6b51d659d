"""The replication job: determine the load mode from the control table, load the rows, and store the new LSN."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column

from wakeline.functions.lsn import format_lsn, parse_lsn
from wakeline.functions.times import utc_now
from wakeline.operators.control import FULL, INCREMENTAL, REJECT, get_destinations
from wakeline.operators.merge import MergeRule
from wakeline.plans.columns import add_new_columns, require_same_columns
from wakeline.plans.full_load import copy_snapshot, run_full_load
from wakeline.plans.incremental import IncrementalRun, Step
from wakeline.runtime import parallel_map, iter_row_batches
from wakeline.sources.source import Source, require_max_lsn, require_lsn_retained
from wakeline.tables.control import (
    Claim,
    ControlStore,
    Replication,
    build_replication_filter,
)
from wakeline.tables.warehouse import Warehouse, destination_name

_log = logging.getLogger(__name__)


class RunRefused(RuntimeError):
    """Raised when a run's control table entry is missing, inactive, locked or ambiguous."""


class RunReport(NamedTuple):
    """The outcome of one run. ``synced_lsn`` is set if and only if the run succeeded."""

    replication: Replication
    mode: str
    rows_read: int = 0
    synced_lsn: bytes | None = None
    refusal: str | None = None
    error: Exception | None = None


@dataclass(frozen=True)
class Replicator:
    """Runs the replications defined in a control table against one warehouse.

    The synced LSN is stored last, after all rows are written. A failed run keeps its lock and its
    previous LSN until ``resume`` finishes it or the lock is reset as stale.

    Attributes:
        control: The control store. Lock takeover (``resume``, catch-up) requires the warehouse's own ``ControlTable``.
        refuse_expired: Reject an LSN outside the log's retention window instead of skipping the missing changes.
        follow_columns: Allow schema evolution when source columns are added or dropped instead of requiring a full load.
    """

    warehouse: Warehouse
    control: ControlStore
    rule: MergeRule = MergeRule.REPLACE
    clock: Callable[[], datetime] = utc_now
    refuse_expired: bool = True
    follow_columns: bool = False

    def sync_table(
        self,
        source: Source,
        project: str,
        dataset: str,
        destination_table: str | None = None,
        modes: Collection[str] = (FULL, INCREMENTAL),
    ) -> RunReport:
        """Sync one destination using the load mode determined by its control row.

        Args:
            source: The table to replicate.
            project: The destination project.
            dataset: The destination dataset.
            destination_table: The destination table name. Defaults to the source table name.
            modes: The allowed load modes, e.g. to prevent a full load during the day.

        Raises:
            RunRefused: If the control table or ``modes`` disallows the run. Nothing is modified in that case.
        """
        spec = source.spec
        destination = destination_name(project, dataset, spec.name, destination_table)
        (report,) = _raise_on_failure(
            self.run(
                {Replication(spec.database, spec.name, destination): source}, modes
            )
        )
        if report.mode == REJECT:
            raise RunRefused(
                f"{spec.database}.{spec.name} to {destination}: {report.refusal}"
            )
        return report

    def sync_destinations(self, source: Source) -> list[RunReport]:
        """Sync every destination of a source table. A rejected or failed run does not stop the others."""
        spec = source.spec
        reports = []
        for batch in iter_row_batches(
            get_destinations(self.control.read(), spec.database, spec.name)
        ):
            reports += self.run(
                {
                    Replication(spec.database, spec.name, row.destination): source
                    for row in batch
                }
            )
        return _raise_on_failure(reports)

    def run(
        self,
        sources: Mapping[Replication, Source],
        modes: Collection[str] = (FULL, INCREMENTAL),
    ) -> list[RunReport]:
        """Run the replications concurrently, syncing all those from the same database to the same LSN.

        Regardless of their number, the control table is written twice: to acquire the locks and to release them.
        """
        source_by_database = {
            replication.database: source
            for replication, source in sources.items()
            if self.refuse_expired
        }
        log_start_lsns = {
            database: source.log_start()
            for database, source in source_by_database.items()
        }
        lock_requests = {
            replication: _get_disallowed_modes(source, modes)
            for replication, source in sources.items()
        }
        claims = self.control.claim(lock_requests, self.clock(), log_start_lsns)
        max_lsns: dict[str, bytes] = {}
        for replication, source in sources.items():
            if (
                claims[replication].mode != REJECT
                and replication.database not in max_lsns
            ):
                max_lsns[replication.database] = require_max_lsn(source)

        def run_replication(replication: Replication) -> RunReport:
            return self._attempt(
                replication,
                sources[replication],
                claims[replication],
                max_lsns.get(replication.database),
            )

        reports = parallel_map(self.warehouse.spark, run_replication, claims)
        synced_lsns = {
            report.replication: report.synced_lsn
            for report in reports
            if report.synced_lsn is not None
        }
        self.control.complete(synced_lsns, self.clock())
        return reports

    def resume(
        self,
        source: Source,
        destination: str,
        until: Step = Step.RELEASED,
        scope: Column | None = None,
    ) -> None:
        """Take over a destination's lock and finish its interrupted run, or start a new run if there is none.

        The caller must ensure that the lock holder is no longer running. If ``until`` is an earlier
        step, the run stops there and keeps the lock, e.g. to inspect the changes before they are
        merged. ``scope`` overrides the control row filter, which defaults to ``own_rows``.
        """
        source.spec.require_mergeable()
        scope = self.own_rows(source, destination) if scope is None else scope
        synced_lsn = self.control.take_over(scope, self.clock())
        if synced_lsn is None:
            raise RunRefused(f"{destination} has no active control row with a position")
        run = self.incremental_run(source, destination)
        if interrupted_run := run.unfinished(synced_lsn):
            batch, last_step = interrupted_run
            run.finish(batch, last_step, until)
        else:
            self.require_unexpired(source, synced_lsn)
            batch = run.run(synced_lsn, require_max_lsn(source), until)
        if until is Step.RELEASED:
            self.control.release({parse_lsn(batch.to_lsn): scope}, self.clock())

    def own_rows(self, source: Source, destination: str) -> Column:
        """Return a filter that matches the control rows of one replication.

        Raises:
            RunRefused: If another active replication writes to the same destination.
        """
        replication = Replication(source.spec.database, source.spec.name, destination)
        if self.control.shares_destination(replication):
            raise RunRefused(f"{destination}: shared_destination")
        return build_replication_filter([replication])

    def require_unexpired(self, source: Source, lsn: bytes) -> None:
        """Enforce ``refuse_expired`` for an LSN obtained through a lock takeover rather than a claim."""
        if self.refuse_expired:
            require_lsn_retained(source, lsn)

    def incremental_run(self, source: Source, destination: str) -> IncrementalRun:
        """Prepare a run for a locked destination, bootstrapping its replica from a snapshot if it is missing."""
        replica = self.warehouse.replica(destination)
        if not replica.current().exists:
            _log.info(
                "%s has a position but no replica, and starts from a snapshot",
                destination,
            )
            copy_snapshot(source, replica)
        if self.follow_columns:
            add_new_columns(source.spec, replica, self.warehouse.landing(destination))
        else:
            require_same_columns(source.spec, replica)
        return IncrementalRun(
            source, self.warehouse, destination, self.rule, self.clock
        )

    def _attempt(
        self,
        replication: Replication,
        source: Source,
        claim: Claim,
        to_lsn: bytes | None,
    ) -> RunReport:
        if claim.mode == REJECT:
            return RunReport(replication, REJECT, refusal=claim.refusal)
        try:
            if claim.mode == FULL:
                rows_read = run_full_load(
                    source,
                    self.warehouse,
                    replication.destination,
                    to_lsn,
                    self.clock(),
                )
            else:
                rows_read = (
                    self.incremental_run(source, replication.destination)
                    .run(claim.from_lsn, to_lsn)
                    .changes
                )
        except Exception as error:
            _log.exception(
                "the run for %s failed and keeps its lock", replication.destination
            )
            return RunReport(replication, claim.mode, error=error)
        _log.info(
            "%s: %s run read %d rows up to %s",
            replication.destination,
            claim.mode.lower(),
            rows_read,
            format_lsn(to_lsn),
        )
        return RunReport(replication, claim.mode, rows_read, to_lsn)


def _get_disallowed_modes(source: Source, modes: Collection[str]) -> dict[str, str]:
    """Return the load modes that are disallowed for the source, each mapped to the reason."""
    disallowed = {
        mode: f"{mode.lower()}_not_allowed"
        for mode in (FULL, INCREMENTAL)
        if mode not in modes
    }
    if source.spec.merge_obstacle:
        disallowed[INCREMENTAL] = source.spec.merge_obstacle
    return disallowed


def _raise_on_failure(reports: list[RunReport]) -> list[RunReport]:
    for report in reports:
        if report.error is not None:
            raise report.error
    return reports
