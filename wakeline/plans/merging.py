"""Merge changes into a stored replica.

A merge reads its changes more than once, and Spark needs accurate size statistics to broadcast them
instead of shuffling the replica. Changes that are not plain files therefore go through ``materialized``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, isnotnull

from wakeline.layout import OPERATION
from wakeline.operators.joins import lookup_by_keys, has_hot_key
from wakeline.operators.landing import pending, select_changes_to_merge
from wakeline.operators.merge import MergeRule, merge
from wakeline.runtime import (
    fits_broadcast,
    materialized,
    shuffle_partitions,
    run_concurrently,
)
from wakeline.tables.buckets import BucketSpec
from wakeline.tables.fileset import FileSet
from wakeline.tables.landing import LandingTable
from wakeline.tables.table import ROWS, Table, TableVersion

# Rebucket a replica once the session's shuffle partition count reaches this multiple of its bucket count.
_MAX_GROWTH_FACTOR = 4


def stage_merge(
    table: Table,
    replica_files: FileSet,
    changes: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = MergeRule.REPLACE,
    insert_observation: Observation | None = None,
    write_observation: Observation | None = None,
) -> FileSet:
    """Merge one change per key into ``replica_files`` and return the staged, uncommitted file set.

    For a large replica, only files containing a changed key are rewritten. However, batches too large to
    broadcast tend to touch every file. The replica is then bucketed by key, so later merges of such batches
    shuffle only the changes. A replica with a hot key is salted instead, since a bucket cannot be split.

    The last path is the newly written one, and ``write_observation`` records its row count as ``rows``.
    """

    def merged(replica_df: DataFrame, changes_df: DataFrame, salted: bool) -> DataFrame:
        merged_df = merge(
            replica_df, changes_df, keys, rule, insert_observation, salted
        )
        return (
            merged_df
            if write_observation is None
            else merged_df.observe(write_observation, count("*").alias("rows"))
        )

    can_broadcast = fits_broadcast(changes)
    current_spec = replica_files.buckets
    target_spec = BucketSpec(list(keys), shuffle_partitions(table.spark))
    if (
        not can_broadcast
        and current_spec
        and current_spec.keys == target_spec.keys
        and current_spec.count * _MAX_GROWTH_FACTOR > target_spec.count
    ):
        replica_df = current_spec.read(
            table.spark, replica_files.paths[0], replica_files.schema
        )
        return table.stage_buckets(
            merged(replica_df, current_spec.deal(changes), salted=False), current_spec
        )

    touched_files, untouched_files = replica_files.split(
        lambda replica_df: lookup_by_keys(replica_df, changes, keys)
    )
    if (
        can_broadcast
        or untouched_files.size() > touched_files.size()
        or has_hot_key(replica_files.read(), keys)
    ):
        return untouched_files + table.stage(
            merged(touched_files.read(), changes, salted=True)
        )
    return table.stage_buckets(
        merged(
            target_spec.deal(replica_files.read()),
            target_spec.deal(changes),
            salted=False,
        ),
        target_spec,
    )


def merge_into(
    replica: Table,
    changes: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = MergeRule.REPLACE,
    **properties: Any,
) -> TableVersion:
    """Merge one change per key and commit the result together with ``properties``."""
    base_version = replica.current()
    return replica.commit(
        base_version,
        {ROWS: stage_merge(replica, base_version.rows, changes, keys, rule)},
        **properties,
    )


def merge_pending(
    replica: Table,
    landing: LandingTable,
    keys: Sequence[str],
    now: datetime,
    rule: MergeRule = MergeRule.REPLACE,
) -> TableVersion:
    """Merge the latest pending landing row for each key, then mark the rows that were read as processed."""
    pending_files = landing.unsettled()
    if not pending_files.paths:
        return replica.current()

    def merge_latest_changes() -> TableVersion:
        with materialized(
            select_changes_to_merge(pending(pending_files.read()), keys, rule)
        ) as changes:
            return merge_into(replica, changes, keys, rule)

    merged_version, staged_stamps = run_concurrently(
        replica.spark,
        merge_latest_changes,
        lambda: landing.stage_stamps(pending_files, now, merged_rows_condition(rule)),
    )
    landing.publish(staged_stamps)
    return merged_version


def merged_rows_condition(rule: MergeRule) -> Column | None:
    """Return a predicate for pending rows that count as merged, or None for all. Rows the rule ignores stay pending."""
    return isnotnull(OPERATION) if rule is MergeRule.REPLACE else None
