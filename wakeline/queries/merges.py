"""Merge queries: apply changes to replicas using the different merge rules that consumers may need."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, trunc

from wakeline.layout import LANDING_COLUMNS, OPERATION
from wakeline.operators import merge
from wakeline.operators.control import get_min_lsn
from wakeline.operators.landing import pending, select_changes_to_merge
from wakeline.operators.merge import MergeRule
from wakeline.plans import merging
from wakeline.plans.roll_forward import (
    copy_as_of,
    merge_with_soft_deletes,
    sync_atomically,
)
from wakeline.plans.summary import Summary
from wakeline.queries import sql
from wakeline.queries.works import AS_OF, MAIN_LINES, NOW, ROW_KEY_COLUMNS, QueryContext
from wakeline.runtime import materialized, union_all

_WINNERS = sql.greatest(sql.PENDING, sql.LANDING_ORDER)


def merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the next literal merge, and return the action it would take for each id with pending rows."""
    ctx = QueryContext(spark, folder)
    pending_rows = pending(
        ctx.read("landing_rows").select(*ROW_KEY_COLUMNS, *LANDING_COLUMNS)
    )
    actions = merge.merge_actions(
        ctx.read("replica_rows"),
        select_changes_to_merge(pending_rows, ROW_KEY_COLUMNS, MergeRule.LITERAL),
        ROW_KEY_COLUMNS,
    )
    return actions.select(*ROW_KEY_COLUMNS, OPERATION, "matched_rows", "action")


MERGE_ACTIONS_SQL = f"""
SELECT id, cdc_operation, count(held.id) AS matched_rows,
       CASE WHEN matched_rows = 0 THEN 'INSERT' WHEN cdc_operation = 1 THEN 'DELETE'
            WHEN cdc_operation != 1 THEN 'UPDATE' ELSE 'NONE' END AS action
FROM {_WINNERS} LEFT JOIN replica_rows held USING (id) GROUP BY id, cdc_operation"""


def merge_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pending rows with plain three-clause ``MERGE`` semantics, which insert even unmatched deletes."""
    ctx = QueryContext(spark, folder)
    replica = ctx.start_replica()
    landing = ctx.start_landing()
    return merging.merge_pending(
        replica, landing, ROW_KEY_COLUMNS, NOW, MergeRule.LITERAL
    ).rows.read()


MERGE_PENDING_SQL = sql.merged_into_replica(_WINNERS)


def merge_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pending rows without inserting unmatched deletes, then repeat the merge to simulate a retry."""
    ctx = QueryContext(spark, folder)
    replica = ctx.start_replica()
    with materialized(
        select_changes_to_merge(
            pending(ctx.read("landing_rows")), ROW_KEY_COLUMNS, MergeRule.GUARDED
        )
    ) as batch:
        merging.merge_into(replica, batch, ROW_KEY_COLUMNS, MergeRule.GUARDED)
        merging.merge_into(replica, batch, ROW_KEY_COLUMNS, MergeRule.GUARDED)
    return replica.read()


MERGE_GUARDED_SQL = sql.merged_into_replica(
    _WINNERS, inserted="cdc_operation IS DISTINCT FROM 1"
)


def merge_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole log to the replica using soft deletes, keeping deleted rows with a flag and timestamp."""
    ctx = QueryContext(spark, folder)
    return merge_with_soft_deletes(
        ctx.source("source_rows"), ctx.start_replica()
    ).rows.read()


MERGE_SOFT_DELETE_SQL = f"""
SELECT {sql.CONVERTED_ROW_COLUMNS}, operation = 1 AS is_deleted, tran_end_time AS change_datetime
FROM {sql.latest_changes()} LEFT JOIN commit_times USING (start_lsn)
UNION ALL SELECT *, false, NULL FROM replica_rows ANTI JOIN change_log USING (id)"""


def table_as_of(
    spark: SparkSession, folder: str, moment: datetime = AS_OF
) -> DataFrame:
    """Write a copy of the replica rolled forward to ``moment``, e.g. for a restore or a period-end snapshot."""
    ctx = QueryContext(spark, folder)
    target_table = ctx.warehouse.table("source_rows_as_of")
    return copy_as_of(
        ctx.source("source_rows"), ctx.read("replica_rows"), moment, target_table
    ).rows.read()


TABLE_AS_OF_SQL = sql.replaced(
    "replica_rows", sql.latest_changes(f"start_lsn <= {sql.lsn_as_of(AS_OF)}")
)


def two_table_consistent_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Atomically publish the replicas of both source tables at the same LSN, and return line totals for each id."""
    ctx = QueryContext(spark, folder)
    sources = [ctx.source("source_rows"), ctx.source("wide_rows")]
    replicas = sync_atomically(sources, ctx.warehouse.table("works")).parts
    parent_rows = replicas["source_rows"].read().selectExpr("id", "true AS is_row")
    line_rows = replicas["wide_rows"].read().selectExpr("id", "false AS is_row", "qty")
    combined = union_all([parent_rows, line_rows])
    return combined.groupBy("id").agg(
        bool_or("is_row").alias("has_row"),
        count_if(~col("is_row")).alias("line_count"),
        F.sum("qty").alias("total_qty"),
    )


_COMMITTED = f"start_lsn <= {sql.HIGH_WATER_MARK}"
_LAST_LINE_CHANGES = sql.latest_changes(_COMMITTED, "wide_changes", "id, line_no")
_LINES = "(SELECT id, line_no, qty FROM wide_rows)"
TWO_TABLE_CONSISTENT_SYNC_SQL = f"""
WITH heads AS ({sql.replaced(sql.SOURCE, sql.latest_changes(_COMMITTED))}),
     lines AS ({sql.replaced(_LINES, _LAST_LINE_CHANGES, "id, line_no, qty", "id, line_no")})
SELECT id, bool_or(heads.id IS NOT NULL) AS has_row, count(line_no) AS line_count, sum(qty)::BIGINT AS total_qty
FROM heads FULL JOIN lines USING (id) GROUP BY id"""


def summary_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update ``wide_rows`` totals by due month and open status, keeping them in sync with the replica."""
    ctx = QueryContext(spark, folder)
    source = ctx.source("wide_rows")
    replica = ctx.warehouse.replica(MAIN_LINES)
    decimal_source = replace(
        source,
        spec=replace(source.spec, types={**source.spec.types, "amount": "NUMERIC"}),
    )
    summary = Summary(
        {"due_month": trunc("due_date", "month"), "is_open": col("is_open")},
        ["qty", "amount"],
    )
    synced_lsn = get_min_lsn(ctx.read("sync_control"), ctx.own_rows("wide_rows"))
    summary.start(decimal_source, replica, synced_lsn)
    if synced_lsn is not None:
        summary.sync(decimal_source, replica, refuse_expired=False)
    return summary.read(replica.current()).selectExpr(
        "due_month",
        "is_open",
        "row_count AS line_count",
        "total_qty",
        "CAST(total_amount AS DECIMAL(38, 4))",
    )


_SUMMED = "id, line_no, due_date, is_open, qty, amount"
_LINE_CHANGES = sql.latest_changes(
    sql.main_unread_condition("wide_rows"), "wide_changes", "id, line_no"
)
SUMMARY_FROM_CHANGES_SQL = f"""
SELECT date_trunc('month', due_date)::DATE AS due_month, is_open, count(*) AS line_count,
       sum(qty)::BIGINT AS total_qty, sum(amount) AS total_amount
FROM ({sql.replaced(f"(SELECT {_SUMMED} FROM wide_rows)", _LINE_CHANGES, _SUMMED, "id, line_no")}) GROUP BY ALL"""
