"""Process a backlog in several incremental runs to limit the size of each run.

The lock is taken over and held throughout, so the caller must ensure that no other run is in progress.
Each run starts from the LSN checkpointed by the previous one, and a later call resumes from there if
this one is interrupted. Pass ``scope`` to select control rows other than the replication's own.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column

from wakeline.functions.lsn import MAX_LSN
from wakeline.operators.changes import get_daily_end_lsns
from wakeline.operators.traffic import split_backlog
from wakeline.plans.incremental import LandedBatch, MergeRecord
from wakeline.plans.sync import Replicator
from wakeline.sources.source import Source, require_max_lsn
from wakeline.tables.table import TableVersion


class CompletedRun(NamedTuple):
    """The batch landed by one run and the resulting replica version.

    ``MergeRule.REPLACE`` does not match existing rows, so under that rule every change counts as an
    insert or a delete.
    """

    batch: LandedBatch
    replica: TableVersion

    @property
    def inserted(self) -> int:
        """The number of keys inserted."""
        return MergeRecord.of(self.replica).inserted

    @property
    def deleted(self) -> int:
        """The number of keys deleted."""
        return self.batch.deletes - MergeRecord.of(self.replica).inserted_deletes

    @property
    def updated(self) -> int:
        """The number of keys updated."""
        return self.batch.changes - self.inserted - self.deleted

    @property
    def replica_rows(self) -> int:
        """The replica's row count, as recorded at write time."""
        return MergeRecord.of(self.replica).replica_rows


def catch_up_daily(
    replicator: Replicator,
    source: Source,
    destination: str,
    scope: Column | None = None,
) -> dict[date, CompletedRun]:
    """Run one incremental load for each day with commits after the destination's last synced LSN."""
    scope, start_lsn = _resolve_scope_and_start_lsn(
        replicator, source, destination, scope
    )
    if start_lsn is None:
        return {}
    end_lsns = get_daily_end_lsns(source.commits(start_lsn, MAX_LSN), start_lsn)
    return dict(
        zip(
            end_lsns,
            _run_batches(
                list(end_lsns.values()), replicator, source, destination, scope
            ),
            strict=True,
        )
    )


def catch_up_in_batches(
    replicator: Replicator,
    source: Source,
    destination: str,
    batches: int,
    scope: Column | None = None,
    up_to_mark: bool = True,
) -> list[CompletedRun]:
    """Run up to ``batches`` incremental loads with similar change counts.

    The last one ends at the high-water mark or, if ``up_to_mark`` is false, at the table's last change up to it.
    """
    scope, start_lsn = _resolve_scope_and_start_lsn(
        replicator, source, destination, scope
    )
    if start_lsn is None:
        return []
    max_lsn = require_max_lsn(source)
    end_lsns = [
        bytes(batch.to_lsn)
        for batch in split_backlog(source.changes(start_lsn, max_lsn), batches)
    ]
    return _run_batches(
        [*end_lsns[:-1], max_lsn] if up_to_mark else end_lsns,
        replicator,
        source,
        destination,
        scope,
    )


def _resolve_scope_and_start_lsn(
    replicator: Replicator, source: Source, destination: str, scope: Column | None
) -> tuple[Column, bytes | None]:
    source.spec.require_mergeable()
    scope = replicator.own_rows(source, destination) if scope is None else scope
    start_lsn = replicator.control.position(scope)
    if start_lsn is not None:
        replicator.require_unexpired(source, start_lsn)
    return scope, start_lsn


def _run_batches(
    end_lsns: Sequence[bytes],
    replicator: Replicator,
    source: Source,
    destination: str,
    scope: Column,
) -> list[CompletedRun]:
    control = replicator.control
    runs: list[CompletedRun] = []
    for to_lsn in end_lsns:
        from_lsn = (
            control.position(scope)
            if runs
            else control.take_over(scope, replicator.clock())
        )
        run = replicator.incremental_run(source, destination)
        runs.append(CompletedRun(run.run(from_lsn, to_lsn), run.replica.current()))
        if len(runs) < len(end_lsns):
            control.advance(scope, to_lsn, replicator.clock())
        else:
            control.release({to_lsn: scope}, replicator.clock())
    return runs
