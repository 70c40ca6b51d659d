"""Landing table operations: selecting changes to merge, marking rows as merged, auditing and compaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from wakeline.functions.names import quoted_col, exclude_names, quote_all
from wakeline.functions.times import truncate_to_millis, time_literal
from wakeline.layout import (
    CHANGED_AT,
    DELETE,
    INSERT,
    LANDING_COLUMNS,
    MERGED_AT,
    OPERATION,
    UPDATE,
)
from wakeline.operators.changes import deduplicate_rows, get_latest_per_key
from wakeline.operators.joins import count_rows_per_key, salted_join
from wakeline.operators.merge import MergeRule


def pending(landing: DataFrame) -> DataFrame:
    """Return the rows that have not been merged yet."""
    return landing.where(f"{MERGED_AT} IS NULL")


def filter_merged(landing: DataFrame) -> DataFrame:
    """Return the rows that have already been merged."""
    return landing.where(f"{MERGED_AT} IS NOT NULL")


def landing_order_columns(landing: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns that order landing rows within a key.

    Landing rows have no LSN, so they are ordered by commit time. The operation and then the value
    columns break ties, keeping the result deterministic regardless of storage order.
    """
    return [
        CHANGED_AT,
        OPERATION,
        *exclude_names(landing.columns, *keys, *LANDING_COLUMNS),
    ]


def select_changes_to_merge(
    pending_df: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = MergeRule.REPLACE,
    extracted_df: DataFrame | None = None,
) -> DataFrame:
    """Select one change per key to merge, from the pending rows and those just extracted from the log.

    Log order is more reliable than commit times, which can be null or move backwards. Under ``REPLACE``
    an extracted row therefore always takes precedence; under the other rules it does so only on a tie.
    """
    order_cols = landing_order_columns(pending_df, keys)
    if rule is MergeRule.REPLACE:
        pending_df = pending_df.where(f"{OPERATION} IS NOT NULL")
    if extracted_df is None:
        return get_latest_per_key(pending_df, keys, order_cols)
    order_cols.insert(0 if rule is MergeRule.REPLACE else 1, "_extracted")
    combined_df = pending_df.withColumn("_extracted", lit(False)).unionByName(
        extracted_df.withColumn("_extracted", lit(True))
    )
    return get_latest_per_key(combined_df, keys, order_cols).drop("_extracted")


def stamp(
    landing: DataFrame, now: datetime, condition: Column | None = None
) -> DataFrame:
    """Mark pending rows as merged at ``now``, limited to those matching ``condition`` if given."""
    merged_at = (
        time_literal(now) if condition is None else when(condition, time_literal(now))
    )
    return landing.withColumn(MERGED_AT, coalesce(MERGED_AT, merged_at))


def audit_pending(landing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest pending row per key, with the pending row count and data quality flags.

    ``tied`` means a different row has the same commit time as the latest one. This holds exactly
    when the minimum and maximum rows at that time differ, so a single aggregation detects it without
    collecting all of a key's rows.
    """
    order_cols = landing_order_columns(landing, keys)
    row = struct(*quote_all(order_cols))
    negated_time = time_literal(datetime(1970, 1, 1)) - col(CHANGED_AT)
    summary_df = (
        pending(landing)
        .groupBy(*quote_all(keys))
        .agg(
            F.max(row).alias("_winner"),
            F.min(struct(isnull(CHANGED_AT), negated_time, row.alias("row")))[
                "row"
            ].alias("_rival"),
            expr("count(*) AS pending_rows"),
            expr(
                f"bool_or(coalesce({OPERATION} NOT IN ({DELETE}, {INSERT}, {UPDATE}), true)) AS bad_operation"
            ),
            expr(f"bool_or({CHANGED_AT} IS NULL) AS undated"),
        )
    )
    return summary_df.selectExpr(
        *quote_all(keys),
        "_winner.*",
        "pending_rows",
        "_winner != _rival AS tied",
        "bad_operation",
        "undated",
    )


def find_suspect_keys(landing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys whose latest pending change is unreliable, with their data quality flags and pending row count."""
    audit_df = audit_pending(landing, keys).selectExpr(
        *quote_all(keys),
        "bad_operation",
        "undated",
        f"tied AND {CHANGED_AT} IS NOT NULL AS conflicting",
        "pending_rows AS held_rows",
    )
    return audit_df.where("bad_operation OR undated OR conflicting")


def get_last_merged(landing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently merged row for each key."""
    return get_latest_per_key(
        filter_merged(landing), keys, [MERGED_AT, *landing_order_columns(landing, keys)]
    )


def compact(landing: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated pending rows and the last merged row per key. Later merges and checks need only these."""
    return deduplicate_rows(pending(landing)), get_last_merged(landing, keys)


def find_undeleted_keys(
    replica: DataFrame, landing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find keys that are still in the replica even though their last merged change was a delete."""
    deletes_df = get_last_merged(
        landing.select(*quote_all(keys), *LANDING_COLUMNS), keys
    ).where(f"{OPERATION} = {DELETE}")
    undeleted_df = count_rows_per_key(replica, deletes_df, keys, "removed_rows").join(
        deletes_df, list(keys)
    )
    return undeleted_df.select(
        *quote_all(keys),
        "removed_rows",
        col(CHANGED_AT).alias("deleted_at"),
        col(MERGED_AT).alias("merged_at"),
    )


def find_missing_landing_rows(
    expected_df: DataFrame, landing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the expected rows with no match in ``landing`` on key, operation and commit time."""
    join_cols = [*keys, OPERATION, CHANGED_AT]
    join_keys_df = (
        landing.withColumn(CHANGED_AT, truncate_to_millis(CHANGED_AT))
        .select(*quote_all(join_cols))
        .distinct()
    )
    landed_df = join_keys_df.toDF(*(f"_landed_{i}" for i in range(len(join_cols))))
    conditions = [
        quoted_col(name).eqNullSafe(quoted_col(alias))
        for name, alias in zip(join_cols, landed_df.columns, strict=True)
    ]
    return expected_df.join(landed_df, conditions, "left_anti")


def find_changes_lost_by_partial_key(
    changes: DataFrame, leading_key: str, trailing_key: str
) -> DataFrame:
    """Find the net changes that would be lost by deduplicating on only the first of two key columns.

    That deduplication keeps the latest change per ``leading_key``, breaking ties by the highest
    ``trailing_key``. The dropped changes are returned, with the retained value in ``kept_<name>``.
    """
    retained_col = f"kept_{trailing_key}"
    latest_df = get_latest_per_key(
        changes, [leading_key], [CHANGED_AT, trailing_key]
    ).select(quoted_col(leading_key), quoted_col(trailing_key).alias(retained_col))
    joined_df = salted_join(
        changes, latest_df.hint("rebalance"), [leading_key], "inner"
    )
    return joined_df.where(quoted_col(trailing_key) != quoted_col(retained_col))
