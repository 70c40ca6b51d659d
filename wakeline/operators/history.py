"""Per-key history from the change log: row versions, before-images and sequence breaks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wakeline.functions.lsn import lsn_literal
from wakeline.functions.names import quoted_col, exclude_names, quote, quote_all
from wakeline.layout import CHANGED_AT, DELETE, INSERT, LOG_ORDER, OPERATION, UPDATE
from wakeline.operators.changes import net_changes, with_commit_time
from wakeline.operators.joins import without_keys
from wakeline.operators.sequence import ScanSpec, scan_all, scan_by_key
from wakeline.runtime import union_all


def starts_version() -> Column:
    """Return 1 for an insert or update, and 0 for a delete, which only closes a version."""
    return expr(f"bigint(operation != {DELETE})")


def build_row_versions(
    log: DataFrame, commits: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with each version valid from its commit until the key's next change commits."""
    changes = with_commit_time(
        log.select(*LOG_ORDER, *quote_all([*keys, *value_cols])), commits
    )
    scan = ScanSpec(
        LOG_ORDER,
        following={"_next": struct(CHANGED_AT)},
        running={"version": starts_version()},
        drop_copies=True,
    )
    versions_df = scan_by_key(changes, keys, scan, sample_of=log)
    return versions_df.where(f"operation != {DELETE}").selectExpr(
        *quote_all(keys),
        "version",
        *quote_all(value_cols),
        f"{CHANGED_AT} AS valid_from",
        f"_next.{CHANGED_AT} AS valid_to",
        "_next IS NULL AS is_current",
    )


def audit_updates(
    log: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each distinct update with its before-image, written columns and changed columns.

    ``columns`` must list all table columns in ordinal order. This matches the bit order of
    ``update_mask``, starting at the least significant bit of its last byte. ``before`` is null when
    the log has no before-image: for a key's first change, and after a delete.
    """
    value_cols = exclude_names(columns, *keys)
    scan = ScanSpec(
        LOG_ORDER,
        previous={"_previous": struct("operation", *quote_all(value_cols))},
        drop_copies=True,
    )
    changes = scan_by_key(
        log.select(*LOG_ORDER, "update_mask", *quote_all(columns)), keys, scan
    )
    updates_df = changes.where(f"operation = {UPDATE}").withColumn(
        "before", expr(f"if(_previous.operation = {DELETE}, NULL, _previous)")
    )
    changed_cols = (
        when(~quoted_col(name).eqNullSafe(col(f"before.{quote(name)}")), name)
        for name in value_cols
    )
    written_cols = (when(_mask_bit(i), name) for i, name in enumerate(columns))
    return updates_df.drop("_previous").withColumns(
        {
            "changed_columns": when(isnotnull("before"), concat_ws(",", *changed_cols)),
            "written_columns": when(
                isnotnull("update_mask"), concat_ws(",", *written_cols)
            ),
        }
    )


def find_sequence_breaks(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find operations that are invalid after the key's previous operation, indicating a missed change."""
    scan = ScanSpec(
        LOG_ORDER,
        previous={"_previous": struct("start_lsn", "operation")},
        drop_copies=True,
    )
    changes = scan_by_key(log.select(*LOG_ORDER, *quote_all(keys)), keys, scan)
    problem_sql = f"""CASE WHEN _previous.operation != {DELETE} THEN if(operation = {INSERT}, 'insert_of_live_row', NULL)
                       WHEN _previous IS NULL THEN NULL
                       WHEN operation = {UPDATE} THEN 'update_of_deleted_row'
                       WHEN operation = {DELETE} THEN 'delete_of_deleted_row' END"""
    classified_df = changes.selectExpr(
        *LOG_ORDER,
        *quote_all(keys),
        f"{problem_sql} AS problem",
        "_previous.start_lsn AS previous_lsn",
    )
    return classified_df.where("problem IS NOT NULL")


def with_parent_rows(
    child_log: DataFrame,
    parent_log: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each distinct child table change to its parent row as of that transaction's commit.

    ``keys`` is the parent's key, with the same column names in both logs. ``parent_state`` is ``live``, ``deleted``,
    or ``unknown`` if the log has no parent change up to that point. ``value_cols`` are null unless the parent is live.
    The as-of join runs as one ordered scan over both logs, avoiding a many-to-many join on hot parent keys.
    """
    parent_change = struct("start_lsn", "operation", *quote_all(value_cols)).alias(
        "_change"
    )
    combined_df = union_all(
        [child_log, parent_log.select(*LOG_ORDER, *quote_all(keys), parent_change)]
    )
    order_cols = ["start_lsn", "_is_child", "seqval", "operation"]
    scan = ScanSpec(order_cols, previous={"_parent": col("_change")}, drop_copies=True)
    enriched_df = scan_by_key(
        combined_df.withColumn("_is_child", isnull("_change")), keys, scan
    ).where("_is_child")
    parent = col("_parent")
    is_live = col("_parent.operation") != DELETE
    return enriched_df.select(
        *quote_all(child_log.columns),
        when(is_live, "live")
        .when(~is_live, "deleted")
        .otherwise("unknown")
        .alias("parent_state"),
        parent["start_lsn"].alias("parent_lsn"),
        *(when(is_live, parent[name]).alias(name) for name in value_cols),
    )


def build_rollback_changes(
    log: DataFrame, keys: Sequence[str], value_cols: Sequence[str], target_lsn: bytes
) -> DataFrame:
    """Build one compensating change per key to roll a table back from the end of ``log`` to ``target_lsn``.

    The first change after that LSN determines the before-image. An insert means the row did not exist,
    and a delete carries the old values. Only an update needs them from the key's earlier changes.
    If those are no longer in the log, ``recoverable`` is false and the values are null.

    The same applies if that first change is invalid after the last one up to ``target_lsn``. A change between them
    was missed and could fall on either side of the LSN. The operation is then derived from the earlier change.
    """
    change = struct(*LOG_ORDER, *quote_all(value_cols))
    is_after_target = col("start_lsn") > lsn_literal(target_lsn)
    boundaries_df = log.groupBy(*quote_all(keys)).agg(
        F.max(when(~is_after_target, change)).alias("_before"),
        F.min(when(is_after_target, change)).alias("_after"),
        F.max(struct(*LOG_ORDER)).alias("_last"),
    )
    next_op = col("_after.operation")
    existed = coalesce(col("_before.operation") != DELETE, next_op != INSERT)
    exists = col("_last.operation") != DELETE
    is_consistent = existed == (next_op != INSERT)
    old_row = when(is_consistent & (next_op == DELETE), col("_after")).when(
        is_consistent & (next_op == UPDATE), col("_before")
    )
    return boundaries_df.where(
        next_op.isNotNull() & (existed | exists | ~is_consistent)
    ).select(
        *quote_all(keys),
        when(~existed, DELETE)
        .when(~exists, INSERT)
        .otherwise(UPDATE)
        .cast("bigint")
        .alias(OPERATION),
        *(old_row[name].alias(name) for name in value_cols),
        (is_consistent & (~existed | old_row.isNotNull())).alias("recoverable"),
    )


def find_commit_order_inversions(
    log: DataFrame, commits: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find keys whose final state would be wrong if changes were ordered by commit time, as in a landing table.

    ``cause`` reports whether the last change has no commit time, ties with the change selected
    instead, or has an earlier time because the clock was set back.
    """
    state = struct("operation", *quote_all(value_cols)).alias("state")
    latest_df = (
        with_commit_time(log, commits)
        .groupBy(*quote_all(keys))
        .agg(
            F.max(struct("start_lsn", "seqval", state, CHANGED_AT)).alias("_last"),
            F.max(struct(CHANGED_AT, state, "start_lsn")).alias("_chosen"),
        )
    )

    def get_after_image(change_col: str) -> Column:
        row = struct(
            *(col(f"{change_col}.state")[name].alias(name) for name in value_cols)
        )
        return when(col(f"{change_col}.state.operation") != DELETE, row)

    last_time = col("_last")[CHANGED_AT]
    chosen_time = col("_chosen")[CHANGED_AT]
    cause = when(last_time.isNull(), "undated").when(
        last_time == chosen_time, "same_time"
    )
    return latest_df.where(
        ~get_after_image("_last").eqNullSafe(get_after_image("_chosen"))
    ).select(
        *quote_all(keys),
        col("_last.start_lsn").alias("last_lsn"),
        col("_chosen.start_lsn").alias("chosen_lsn"),
        cause.otherwise("clock_set_back").alias("cause"),
    )


def build_restored_rows(
    source: DataFrame, log: DataFrame, id_col: str, defaults: Mapping[str, Column]
) -> DataFrame:
    """Rebuild rows that remain deleted as new source rows, with the original key in ``old_<key>``.

    Like inserts into the source, they receive the ``defaults`` and consecutive identity values,
    starting after the maximum found in the table or its log.
    """
    key = quote(id_col)
    (max_id,) = source.select(key).union(log.select(key)).agg(F.max(key)).first()
    deleted_df = without_keys(
        net_changes(log, [id_col]).where(f"operation = {DELETE}"), source, [id_col]
    )
    numbered_df = scan_all(
        deleted_df.select(*quote_all(source.columns)),
        ScanSpec([id_col], running={"_number": lit(1)}),
    )
    overrides = {
        f"old_{id_col}": quoted_col(id_col),
        id_col: col("_number") + lit(max_id),
        **defaults,
    }
    return numbered_df.select(
        *(
            overrides.get(name, quoted_col(name)).alias(name)
            for name in (*source.columns, f"old_{id_col}")
        )
    )


def _mask_bit(column_index: int) -> Column:
    byte, bit = divmod(column_index, 8)
    return expr(
        f"getbit(int(conv(hex(substring(update_mask, {-1 - byte}, 1)), 16, 10)), {bit}) = 1"
    )
