"""Jobs that apply a change log directly to tables, without needing a landing table or a stored start LSN.

Each changed key takes its latest change. Replaying changes that a table already reflects is
therefore idempotent, and the exact time of its snapshot does not need to be known.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wakeline.functions.lsn import MIN_LSN, MAX_LSN, format_lsn, parse_lsn
from wakeline.functions.names import quote_all
from wakeline.functions.times import time_literal
from wakeline.layout import CHANGED_AT, DELETE, OPERATION, UPDATE
from wakeline.operators.changes import net_changes, get_lsn_as_of, to_warehouse_changes
from wakeline.operators.merge import merge
from wakeline.plans.full_load import copy_snapshot
from wakeline.plans.merging import merge_into, stage_merge
from wakeline.runtime import parallel_map, materialized
from wakeline.sources.source import (
    Source,
    require_max_lsn,
    read_net_changes,
    require_lsn_retained,
)
from wakeline.tables.fileset import FileSet
from wakeline.tables.table import Table, TableVersion

IS_DELETED = "is_deleted"


def load_and_catch_up(source: Source, replica: Table) -> TableVersion:
    """Bootstrap a replica from a snapshot read during concurrent writes, then replay the log to make it consistent.

    The end LSN is read after the snapshot, so the replay covers every change the snapshot may partially reflect.
    """
    copy_snapshot(source, replica)
    to_lsn = require_max_lsn(source)
    with materialized(read_latest_changes(source, MIN_LSN, to_lsn)) as changes_df:
        return merge_into(replica, changes_df, source.spec.keys, lsn=format_lsn(to_lsn))


def copy_as_of(
    source: Source, replica_df: DataFrame, as_of: datetime, target: Table
) -> TableVersion:
    """Roll an older replica forward to ``as_of`` and write the result to ``target``.

    The timestamp is resolved to an LSN first, so transactions are applied in full and in order, even
    if their own commit time is missing or affected by clock skew.
    """
    to_lsn = get_lsn_as_of(source.commits(MIN_LSN, MAX_LSN), as_of)
    if to_lsn is None:
        return target.overwrite(replica_df, lsn=None)
    with materialized(read_latest_changes(source, MIN_LSN, to_lsn)) as changes_df:
        return target.overwrite(
            merge(replica_df, changes_df, source.spec.keys), lsn=format_lsn(to_lsn)
        )


def merge_with_soft_deletes(source: Source, replica: Table) -> TableVersion:
    """Apply the entire log, keeping deleted rows with an ``is_deleted`` flag and their commit time.

    If the replica lacks these two columns, they are added in a one-time full rewrite.
    """
    spec, replica_df = source.spec, replica.read()
    flagged_df = to_warehouse_changes(
        read_net_changes(source, MIN_LSN, MAX_LSN), spec
    ).selectExpr(
        *quote_all(spec.columns),
        f"{OPERATION} = {DELETE} AS {IS_DELETED}",
        CHANGED_AT,
        f"{UPDATE} AS {OPERATION}",
    )
    with materialized(flagged_df) as updates_df:
        if IS_DELETED in replica_df.columns:
            return merge_into(replica, updates_df, spec.keys)
        active_df = replica_df.withColumns(
            {IS_DELETED: lit(False), CHANGED_AT: time_literal(None)}
        )
        return replica.overwrite(merge(active_df, updates_df, spec.keys))


def sync_atomically(sources: Sequence[Source], replicas: Table) -> TableVersion:
    """Sync the replicas of related tables to the same LSN, so readers never see a partial transaction.

    Each replica is a part of ``replicas`` named after its source table, and all are committed atomically
    with the LSN. The first call bootstraps from snapshots, and later calls continue from the stored LSN.
    """
    base = replicas.current()
    to_lsn = require_max_lsn(sources[0])

    def stage_replica(source: Source) -> tuple[str, FileSet]:
        spec = source.spec
        existing_files = base.parts.get(source.spec.name)
        from_lsn = parse_lsn(base.properties["lsn"]) if existing_files else MIN_LSN
        require_lsn_retained(source, from_lsn)
        with materialized(read_latest_changes(source, from_lsn, to_lsn)) as changes_df:
            if existing_files:
                return spec.name, stage_merge(
                    replicas, existing_files, changes_df, spec.keys
                )
            return spec.name, replicas.stage(
                merge(spec.replica_rows(source.snapshot()), changes_df, spec.keys)
            )

    return replicas.commit(
        base,
        dict(parallel_map(replicas.spark, stage_replica, sources)),
        lsn=format_lsn(to_lsn),
    )


def read_latest_changes(source: Source, from_lsn: bytes, to_lsn: bytes) -> DataFrame:
    """Return the latest change per key in an LSN range, in the schema a merge expects."""
    spec = source.spec
    spec.require_mergeable()
    latest_df = net_changes(source.changes(from_lsn, to_lsn), spec.in_log(spec.keys))
    return to_warehouse_changes(latest_df, spec).select(
        OPERATION, *quote_all(spec.columns)
    )
