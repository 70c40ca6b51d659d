"""Fully reload replicas whose synced LSN is outside the log's retention window."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wakeline.operators.control import FULL, REJECT, filter_active, matches_table
from wakeline.plans.full_load import run_full_load
from wakeline.plans.sync import Replicator
from wakeline.runtime import parallel_map, iter_row_batches
from wakeline.sources.source import Source, require_max_lsn
from wakeline.tables.control import Replication

KEEP = "KEEP"
RELOAD = "RELOAD"


class ReloadReport(NamedTuple):
    """The action taken for a destination and its resulting synced LSN."""

    destination: str
    action: str
    synced_lsn: bytes | None


def reload_expired(
    replicator: Replicator, source: Source, log_start_lsn: bytes | None
) -> list[ReloadReport]:
    """Reload each of a table's active destinations whose synced LSN is before ``log_start_lsn``.

    Expired destinations that are locked or have multiple control rows are rejected. Pending landing rows predate
    the new snapshot, so they are marked as merged without being applied. ``Table.free_space`` runs afterwards.
    """
    control_df = filter_active(replicator.control.read()).where(
        matches_table(source.spec.database, source.spec.name)
    )
    destinations_df = (
        control_df.where("destination IS NOT NULL")
        .groupBy("destination")
        .agg(
            F.min("last_lsn_synced").alias("position"),
            expr("count(*) = 1 AND count(last_sync_end) = 1 AS idle"),
        )
    )
    return [
        report
        for batch in iter_row_batches(destinations_df)
        for report in _reload_wave(replicator, source, batch, log_start_lsn)
    ]


def _reload_wave(
    replicator: Replicator,
    source: Source,
    batch: list[Row],
    log_start_lsn: bytes | None,
) -> list[ReloadReport]:
    spec = source.spec
    warehouse = replicator.warehouse
    expired = [
        row
        for row in batch
        if None not in (row.position, log_start_lsn) and row.position < log_start_lsn
    ]
    lock_requests = {
        Replication(spec.database, spec.name, row.destination): {FULL: "reset"}
        for row in expired
        if row.idle
    }
    locked = [
        replication
        for replication, claim in replicator.control.claim(
            lock_requests, replicator.clock()
        ).items()
        if not claim.refusal
    ]
    to_lsn = require_max_lsn(source) if locked else None

    def reload_destination(replication: Replication) -> str:
        run_full_load(
            source, warehouse, replication.destination, to_lsn, replicator.clock()
        )
        warehouse.replica(replication.destination).free_space()
        warehouse.landing(replication.destination).free_space()
        return replication.destination

    reloaded = parallel_map(warehouse.spark, reload_destination, locked)
    replicator.control.complete(dict.fromkeys(locked, to_lsn), replicator.clock())
    return [
        (
            ReloadReport(row.destination, RELOAD, to_lsn)
            if row.destination in reloaded
            else ReloadReport(
                row.destination, REJECT if row in expired else KEEP, row.position
            )
        )
        for row in batch
    ]
