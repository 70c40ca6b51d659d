"""Merge upserts and deletes into a replica, one change per key.

No merge rule uses a full outer join, which supports neither broadcasting a small batch nor salting
the replica's hot keys. The replica is always on the left side of a join, where both are possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit

from wakeline.functions.names import quoted_col, exclude_names, quote, quote_all
from wakeline.layout import DELETE, OPERATION
from wakeline.operators.changes import get_latest_per_key
from wakeline.operators.joins import (
    drop_keys,
    count_rows_per_key,
    salted_join,
    without_keys,
)


class MergeRule(Enum):
    """How a merge handles duplicate keys, null operations and unmatched deletes."""

    REPLACE = "replace"
    """Each changed key ends up with exactly one row, or none after a delete. Changes with a null
    operation are ignored. The merge is idempotent and deduplicates the changed keys."""

    GUARDED = "guarded"
    """Every matched row is deleted or updated, so duplicates are preserved. A change with a null
    operation leaves matched rows unchanged. Unmatched changes are inserted, except for deletes."""

    LITERAL = "literal"
    """Like ``GUARDED``, but also inserts unmatched deletes, as a SQL ``MERGE`` with an unconditional
    ``WHEN NOT MATCHED`` clause does. Use for replicas that must match the output of such a statement."""


def merge(
    replica: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = MergeRule.REPLACE,
    insert_observation: Observation | None = None,
    use_salting: bool = True,
) -> DataFrame:
    """Apply ``changes``, which has one row per key with an operation and the replica's columns, to the replica.

    Columns missing from ``changes`` keep their existing values and are null in new rows. ``insert_observation``
    collects ``change_counts`` for the changes written as new rows. If the replica is known to have no hot
    keys, disable ``use_salting`` to skip the salted joins and their sampling.
    """
    if not keys:
        raise ValueError("changes cannot be merged without a key")
    columns = quote_all(replica.columns)
    missing_cols = exclude_names(replica.columns, *changes.columns)
    if rule is MergeRule.REPLACE:
        valid_df = changes.where(f"{OPERATION} IS NOT NULL")
        retained_df = (drop_keys if use_salting else without_keys)(
            replica, valid_df, keys
        )
        inserts_df = valid_df.where(f"{OPERATION} != {DELETE}")
        if missing_cols:
            existing_df = get_latest_per_key(
                replica.select(*quote_all([*keys, *missing_cols])), keys, missing_cols
            )
            inserts_df = inserts_df.join(existing_df, list(keys), "left")
    else:
        retained_df = _update_matched(replica, changes, keys, use_salting)
        inserts_df = _find_unmatched(changes, replica, keys)
        inserts_df = inserts_df.withColumns({name: lit(None) for name in missing_cols})
        if rule is MergeRule.GUARDED:
            inserts_df = inserts_df.where(f"{OPERATION} IS DISTINCT FROM {DELETE}")
    if insert_observation is not None:
        inserts_df = inserts_df.observe(insert_observation, *change_counts())
    return retained_df.select(*columns).union(inserts_df.select(*columns))


def change_counts() -> tuple[Column, Column]:
    """Return aggregate expressions that count all ``changes`` and the ``deletes`` among them."""
    return expr("count(*) AS changes"), expr(
        f"count_if({OPERATION} = {DELETE}) AS deletes"
    )


def merge_actions(
    replica: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Annotate each change with its count of matching replica rows and the action a ``LITERAL`` merge would take."""
    joined_df = changes.join(
        count_rows_per_key(replica, changes, keys, "matched_rows"), list(keys), "left"
    )
    action_sql = f"""CASE WHEN matched_rows IS NULL THEN 'INSERT'
                      WHEN {OPERATION} IS NULL THEN 'NONE'
                      WHEN {OPERATION} = {DELETE} THEN 'DELETE'
                      ELSE 'UPDATE' END"""
    return joined_df.withColumns(
        {"action": expr(action_sql), "matched_rows": expr("coalesce(matched_rows, 0)")}
    )


def _update_matched(
    replica: DataFrame, changes: DataFrame, keys: Sequence[str], use_salting: bool
) -> DataFrame:
    value_cols = [
        name
        for name in exclude_names(replica.columns, *keys)
        if name in changes.columns
    ]
    aliases = {name: f"_new_{i}" for i, name in enumerate(value_cols)}
    new_values = (quoted_col(name).alias(alias) for name, alias in aliases.items())
    lookup_df = changes.select(*quote_all(keys), OPERATION, *new_values)
    joined_df = (
        salted_join(replica, lookup_df, keys, "left")
        if use_salting
        else replica.join(lookup_df, list(keys), "left")
    )
    assignments = {
        name: expr(f"if({OPERATION} IS NULL, {quote(name)}, {alias})")
        for name, alias in aliases.items()
    }
    return joined_df.where(f"{OPERATION} IS DISTINCT FROM {DELETE}").withColumns(
        assignments
    )


def _find_unmatched(
    changes: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return without_keys(
        changes, count_rows_per_key(replica, changes, keys, "_rows"), keys
    )
