"""Repair and recovery jobs for replicas and source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from wakeline.functions.names import quote_all
from wakeline.operators.compare import find_duplicate_keys, build_repair_changes
from wakeline.operators.history import build_restored_rows
from wakeline.operators.joins import drop_keys, lookup_by_keys
from wakeline.operators.landing import find_undeleted_keys
from wakeline.plans.merging import merge_pending
from wakeline.runtime import materialize
from wakeline.sources.source import Source
from wakeline.tables.landing import LandingTable
from wakeline.tables.table import ROWS, Table, TableVersion


def purge_undeleted_rows(
    replica: Table, landing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the rows that literal merges inserted from unmatched deletes, and return their keys."""
    base = replica.current()
    undeleted_keys_df = materialize(
        find_undeleted_keys(base.rows.read(), landing_df, keys), "ghosts"
    )
    staged_files = replica.restage(
        base.rows,
        affected=lambda df: lookup_by_keys(df, undeleted_keys_df, keys),
        change=lambda df: drop_keys(df, undeleted_keys_df, keys),
    )
    replica.commit(base, {ROWS: staged_files})
    return undeleted_keys_df


def land_repairs(
    source: Source,
    replica_df: DataFrame,
    landing: LandingTable,
    read_at: datetime,
    exact: bool = False,
) -> DataFrame:
    """Land and return the changes that, once merged, reconcile the replica with the source snapshot.

    Unless ``exact`` is set, duplicates of a correct row and precision beyond the warehouse type are ignored.
    """
    spec = source.spec
    spec.require_mergeable()
    expected_df = spec.replica_rows(source.snapshot())
    actual_df = replica_df if exact else spec.replica_rows(replica_df)
    repair_files = landing.stage(
        build_repair_changes(
            expected_df, actual_df, spec.keys, read_at, mend_copies=exact
        )
    )
    landing.append_staged(repair_files)
    return repair_files.read()


def repair_replica(
    source: Source, replica: Table, landing: LandingTable, now: datetime
) -> TableVersion:
    """Reconcile the replica with the source snapshot, changing only the keys that differ.

    No change log is needed, so this can also sync a table without CDC. Pending rows are merged
    first, since they would otherwise be applied on top of the newer snapshot.
    """
    merge_pending(replica, landing, source.spec.keys, now)
    land_repairs(source, replica.read(), landing, now, exact=True)
    return merge_pending(replica, landing, source.spec.keys, now)


def restore_deleted(
    source_df: DataFrame,
    log_df: DataFrame,
    identity_column: str,
    defaults: Mapping[str, Column],
    target: Table,
) -> DataFrame:
    """Copy the source to ``target`` with its deleted rows reinserted as new rows, and return the restored rows.

    The copy is committed only if its identity column is still unique.
    """
    restored_df = materialize(
        build_restored_rows(source_df, log_df, identity_column, defaults), "restored"
    )
    staged_files = target.stage(
        source_df.union(restored_df.select(*quote_all(source_df.columns)))
    )
    if not find_duplicate_keys(staged_files.read(), [identity_column]).isEmpty():
        raise ValueError(f"{identity_column} would not be unique in {target.path}")
    target.commit(target.current(), {ROWS: staged_files})
    return restored_df
