"""Replica reconciliation and repair queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.lsn import MIN_LSN, MAX_LSN
from wakeline.functions.times import time_literal
from wakeline.layout import OPERATION
from wakeline.operators import compare
from wakeline.operators.changes import between, get_lsn_as_of
from wakeline.operators.history import build_rollback_changes
from wakeline.operators.landing import pending
from wakeline.plans.repair import (
    land_repairs,
    purge_undeleted_rows,
    repair_replica,
    restore_deleted,
)
from wakeline.queries import sql
from wakeline.queries.works import (
    AS_OF,
    MAIN_ROWS,
    NOW,
    ROW_KEY_COLUMNS,
    ROW_VALUE_COLUMNS,
    QueryContext,
)

_SAME_VALUES = " AND ".join(
    f"held.{name} IS NOT DISTINCT FROM wanted.{name}"
    for name in (*ROW_KEY_COLUMNS, *ROW_VALUE_COLUMNS)
)
_UNREAD_IDS = (
    f"(SELECT id FROM change_log WHERE start_lsn >= {sql.position(MAIN_ROWS)})"
)


def replica_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids in the replica, distinguishing exact duplicates from conflicting versions."""
    return compare.summarize_replica_duplicates(
        *_read_source_and_replica(QueryContext(spark, folder)), ROW_KEY_COLUMNS
    )


REPLICA_KEY_CHECK_SQL = f"""
SELECT id, count(*) AS copies, count(DISTINCT (held.time_created, held.str_field, held.float_field)) AS versions,
       bool_or(wanted.id IS NOT NULL) AS in_source, count(*) FILTER ({_SAME_VALUES}) AS matching_copies
FROM {sql.REPLICA} held LEFT JOIN {sql.SOURCE} wanted USING (id) GROUP BY id HAVING count(*) > 1"""


def replica_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that differ between source and replica, with the cause: an unread change, a pending change or drift."""
    ctx = QueryContext(spark, folder)
    return compare.reconcile(
        *_read_source_and_replica(ctx), ROW_KEY_COLUMNS, *_unread_and_pending_keys(ctx)
    )


REPLICA_RECONCILE_SQL = f"""
SELECT id, CASE WHEN count(held.id) = 0 THEN 'missing' WHEN count(wanted.id) = 0 THEN 'extra'
                WHEN count(*) > 1 THEN 'repeated' WHEN NOT bool_and({_SAME_VALUES}) THEN 'changed' END AS difference,
       count(held.id) AS replica_count,
       any_value(CASE WHEN id IN {_UNREAD_IDS} THEN 'unread'
                      WHEN id IN (SELECT id FROM {sql.PENDING}) THEN 'pending' ELSE 'drift' END) AS cause
FROM {sql.REPLICA} held FULL JOIN {sql.SOURCE} wanted USING (id) GROUP BY id HAVING difference IS NOT NULL"""


def replica_range_compare(
    spark: SparkSession, folder: str, block_size: int = 64
) -> DataFrame:
    """Compare source and replica in blocks of ids, excluding ids with in-flight changes."""
    ctx = QueryContext(spark, folder)
    unread_keys, pending_keys = _unread_and_pending_keys(ctx)
    return compare.compare_blocks(
        *_read_source_and_replica(ctx),
        ROW_KEY_COLUMNS,
        unread_keys.union(pending_keys),
        block_size,
    )


REPLICA_RANGE_COMPARE_SQL = f"""
SELECT id - (id & 63) AS block_start, sum(in_source)::BIGINT AS source_count,
       sum(in_replica)::BIGINT AS replica_count, bool_and(in_source = in_replica) AS same
FROM (SELECT {sql.ROW_COLUMNS}, count(*) FILTER (is_source) AS in_source, count(*) FILTER (NOT is_source) AS in_replica
      FROM (SELECT *, true AS is_source FROM {sql.SOURCE} UNION ALL SELECT *, false FROM {sql.REPLICA})
      WHERE id NOT IN {_UNREAD_IDS} AND id NOT IN (SELECT id FROM {sql.PENDING}) GROUP BY {sql.ROW_COLUMNS})
GROUP BY block_start"""


def drift_sample_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of mismatched ids from a deterministic sample, as a cheap daily check for replica drift."""
    return compare.estimate_drift(
        *_read_source_and_replica(QueryContext(spark, folder)), ROW_KEY_COLUMNS
    )


def snapshot_diff_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Land and return the inserts, updates and deletes needed to make the replica match the source."""
    ctx = QueryContext(spark, folder)
    landing = ctx.warehouse.landing(MAIN_ROWS)
    repairs = land_repairs(
        ctx.source("source_rows"), ctx.read("replica_rows"), landing, NOW
    )
    return repairs.select(*ROW_KEY_COLUMNS, OPERATION, *ROW_VALUE_COLUMNS)


SNAPSHOT_DIFF_CHANGES_SQL = f"""
SELECT DISTINCT id, CASE WHEN held.id IS NULL THEN 2 WHEN wanted.id IS NULL THEN 1 ELSE 4 END::BIGINT AS cdc_operation,
       wanted.time_created, wanted.str_field, wanted.float_field
FROM {sql.REPLICA} held FULL JOIN {sql.SOURCE} wanted USING (id) WHERE NOT ({_SAME_VALUES})"""


def replica_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Resync the replica with the source without a change log, by landing and merging only the differences."""
    ctx = QueryContext(spark, folder)
    source = ctx.source("source_rows")
    landing = ctx.warehouse.landing(MAIN_ROWS, source.spec.landing_schema)
    return repair_replica(source, ctx.start_replica(), landing, NOW).rows.read()


REPLICA_REPAIR_SQL = f"FROM {sql.SOURCE}"


def rollback_changes(
    spark: SparkSession, folder: str, moment: datetime = AS_OF
) -> DataFrame:
    """Build the changes that roll back everything committed after ``moment``, e.g. an accidental mass update."""
    ctx = QueryContext(spark, folder)
    rollback_lsn = get_lsn_as_of(ctx.read("commit_times"), moment) or MIN_LSN
    return build_rollback_changes(
        ctx.read("change_log"), ROW_KEY_COLUMNS, ROW_VALUE_COLUMNS, rollback_lsn
    )


_UNDONE = f"start_lsn > coalesce({sql.lsn_as_of(AS_OF)}, unhex('{MIN_LSN.hex()}'))"
ROLLBACK_CHANGES_SQL = f"""
WITH earliest AS (
         FROM change_log WHERE {_UNDONE} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LOG_ORDER}) = 1),
     ends AS (
         SELECT id, coalesce(earlier.operation != 1, earliest.operation != 2) AS existed,
                latest.operation != 1 AS remains,
                existed = (earliest.operation != 2) AS fits,
                if(fits AND existed, if(earliest.operation = 1, earliest, earlier), NULL) AS old
         FROM earliest JOIN {sql.latest_changes()} latest USING (id)
         LEFT JOIN {sql.latest_changes(f"NOT {_UNDONE}")} earlier USING (id))
SELECT id, CASE WHEN NOT existed THEN 1 WHEN NOT remains THEN 2 ELSE 4 END::BIGINT AS cdc_operation,
       old.time_created, old.str_field, old.float_field, fits AND (NOT existed OR old.id IS NOT NULL) AS recoverable
FROM ends WHERE existed OR remains OR NOT fits"""


def ghost_row_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Remove and report the replica rows that earlier merges inserted from unmatched deletes."""
    ctx = QueryContext(spark, folder)
    return purge_undeleted_rows(
        ctx.start_replica(), ctx.read("landing_rows"), ROW_KEY_COLUMNS
    )


GHOST_ROW_PURGE_SQL = f"""
SELECT id, count(*) AS removed_rows, change_datetime AS deleted_at, normalized_time AS merged_at
FROM {sql.greatest(sql.MERGED, "normalized_time, change_datetime, cdc_operation")} JOIN replica_rows USING (id)
WHERE cdc_operation = 1 GROUP BY id, change_datetime, normalized_time"""


def restore_deleted_rows(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Restore deleted rows into a copy of the source with new consecutive ids, and return them."""
    ctx = QueryContext(spark, folder)
    target_table = ctx.warehouse.table("source_rows_restored")
    defaults = {"time_created": time_literal(now)}
    restored = restore_deleted(
        ctx.read("source_rows"), ctx.read("change_log"), "id", defaults, target_table
    )
    return restored.select("id", "old_id", *ROW_VALUE_COLUMNS)


RESTORE_DELETED_ROWS_SQL = f"""
SELECT (SELECT max(id) FROM (SELECT id FROM source_rows UNION ALL SELECT id FROM change_log))
           + row_number() OVER (ORDER BY gone.id) AS id,
       gone.id AS old_id, {sql.NOW} AS time_created, str_field, float_field
FROM {sql.latest_changes()} gone ANTI JOIN source_rows USING (id) WHERE operation = 1"""


def _read_source_and_replica(ctx: QueryContext) -> tuple[DataFrame, DataFrame]:
    source = ctx.source("source_rows")
    return source.spec.replica_rows(source.snapshot()), source.spec.replica_rows(
        ctx.read("replica_rows")
    )


def _unread_and_pending_keys(ctx: QueryContext) -> tuple[DataFrame, DataFrame]:
    unread_changes = between(ctx.read("change_log"), ctx.position(MAIN_ROWS), MAX_LSN)
    return unread_changes.select(*ROW_KEY_COLUMNS), pending(
        ctx.read("landing_rows")
    ).select(*ROW_KEY_COLUMNS)
