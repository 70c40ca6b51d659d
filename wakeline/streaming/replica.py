"""Keep a replica up to date from changes that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.lsn import lsn_literal, parse_lsn
from wakeline.functions.names import quoted_col, quote, quote_all
from wakeline.functions.times import zone_free_literal
from wakeline.layout import LOG_ORDER, MERGED_AT, OPERATION
from wakeline.operators.changes import get_latest_per_key, to_warehouse_changes
from wakeline.operators.landing import landing_order_columns, pending
from wakeline.plans.merging import stage_merge
from wakeline.sources.source import as_log_rows
from wakeline.spec import TableSpec
from wakeline.streaming.ledger import Ledger, commit_ledgers
from wakeline.tables.table import Table

# Table part that tracks the changes applied to the replica, including those for deleted keys.
APPLIED = "applied"


def apply_changes(
    changes: DataFrame, replica: Table, spec: TableSpec
) -> DataStreamWriter:
    """Merge the latest change per key, in log order, into the replica.

    If batch runs have synced the replica to an LSN, it already reflects every change up to that LSN,
    so those changes are skipped however late they arrive.
    """
    spec.require_mergeable(beside=LOG_ORDER)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        if synced_lsn := replica.current().properties.get("lsn"):
            batch_df = batch_df.where(
                col("start_lsn") > lsn_literal(parse_lsn(synced_lsn))
            )
        apply_latest_changes(batch_df, replica, spec.keys, LOG_ORDER)

    return to_warehouse_changes(
        as_log_rows(changes, spec), spec
    ).writeStream.foreachBatch(apply_batch)


def merge_landing_stream(
    landing_df: DataFrame, replica: Table, keys: Sequence[str]
) -> DataStreamWriter:
    """Merge the latest pending landing row per key, by commit time, into the replica."""
    changes = pending(landing_df).where(isnotnull(OPERATION)).drop(MERGED_AT)
    order_by = landing_order_columns(landing_df, keys)
    return changes.writeStream.foreachBatch(
        lambda batch_df, _: apply_latest_changes(batch_df, replica, keys, order_by)
    )


def apply_latest_changes(
    batch_df: DataFrame, replica: Table, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Apply each key's latest change according to ``order_by``, unless an equal or newer one was already applied.

    New changes are staged once. The same files are merged into the replica and appended to the
    applied-changes ledger, which reads only the key and ordering columns.
    """
    # Nulls sort first inside a struct, so the minimum is null only for an empty batch.
    (oldest,) = batch_df.agg(F.min(struct(quote(order_by[0])))).first()
    if oldest is None:
        return
    base = replica.current()
    ledger = Ledger.open(
        replica, base, APPLIED, batch_df.select(*quote_all([*keys, *order_by])).schema
    )
    applied_df = _prune_applied_changes(ledger.files.read(), order_by[0], oldest[0])
    staged_files = replica.stage(
        _filter_newer_changes(
            get_latest_per_key(batch_df, keys, order_by), applied_df, keys, order_by
        )
    )
    columns = [name for name in base.rows.schema.names if name in batch_df.columns]
    changes = staged_files.read().select(OPERATION, *quote_all(columns))
    if not changes.isEmpty():
        ledger = ledger.extend(
            staged_files, tidy=lambda df: get_latest_per_key(df, keys, order_by)
        )
        commit_ledgers(
            base, ledger, rows=stage_merge(replica, base.rows, changes, keys)
        )


def _prune_applied_changes(
    applied_df: DataFrame, order_column: str, lower_bound: Any
) -> DataFrame:
    """Filter out applied changes older than the entire batch, which is usually nearly all of them."""
    return (
        applied_df
        if lower_bound is None
        else applied_df.where(
            quoted_col(order_column) >= zone_free_literal(lower_bound)
        )
    )


def _filter_newer_changes(
    changes: DataFrame,
    applied_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    sort_key = struct(*quote_all(order_by))
    applied_keys = applied_df.select(
        struct(*quote_all(keys)).alias("_key"), sort_key.alias("_place")
    )
    key_conditions = [quoted_col(key) == col(f"_key.{quote(key)}") for key in keys]
    return changes.join(
        applied_keys, [*key_conditions, col("_place") >= sort_key], "left_anti"
    )
