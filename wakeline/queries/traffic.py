"""Exact change traffic metrics for tuning schedules, batch sizes and parallelism."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.lsn import with_hex_lsns
from wakeline.operators import groups, traffic
from wakeline.queries import sql
from wakeline.queries.works import MAIN_ROWS, ROW_KEY_COLUMNS, QueryContext


def backlog_batches(spark: SparkSession, folder: str, batches: int = 16) -> DataFrame:
    """Divide the change backlog into roughly equal batches on transaction boundaries."""
    backlog_df, _ = QueryContext(spark, folder).backlog("change_log", MAIN_ROWS)
    return with_hex_lsns(
        traffic.backlog_batches(backlog_df, ROW_KEY_COLUMNS, batches),
        "from_lsn",
        "to_lsn",
    )


BACKLOG_BATCHES_SQL = f"""
SELECT batch_no::INT AS batch_no, {sql.text("min(start_lsn)")} AS from_lsn, {sql.text("max(start_lsn)")} AS to_lsn,
       count(DISTINCT start_lsn) AS transactions, count(*) AS changes, count(DISTINCT id) AS ids
FROM (SELECT *, 1 + 16 * (rank() OVER (ORDER BY start_lsn) - 1) // count(*) OVER () AS batch_no
      FROM {sql.CHANGES} WHERE {sql.unread_condition(MAIN_ROWS)})
GROUP BY batch_no"""


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each transaction's duration and size across both logs to identify replication bottlenecks."""
    ctx = QueryContext(spark, folder)
    logs = {
        "log_changes": ctx.read("change_log"),
        "wide_log_changes": ctx.read("wide_changes"),
    }
    return with_hex_lsns(
        traffic.transaction_summary(logs, ctx.read("commit_times"), ROW_KEY_COLUMNS),
        "start_lsn",
    )


TRANSACTION_SUMMARY_SQL = f"""
SELECT {sql.text("start_lsn")} AS start_lsn,
       count(*) FILTER (NOT wide) AS log_changes, count(*) FILTER (wide) AS wide_log_changes,
       count(*) FILTER (operation = 1) AS deletes, count(DISTINCT id) AS ids, any_value(tran_end_time) AS committed_at,
       any_value({sql.elapsed_units(1000, "tran_begin_time", "tran_end_time")}) AS duration_ms
FROM (SELECT {sql.LOG_ORDER}, id, false AS wide FROM change_log
      UNION SELECT {sql.LOG_ORDER}, id, true FROM wide_changes)
LEFT JOIN commit_times USING (start_lsn) GROUP BY start_lsn"""


def transaction_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Split each hour's transactions into groups with disjoint ids, so the groups can be applied in parallel."""
    ctx = QueryContext(spark, folder)
    groups_df = groups.compute_transaction_groups(
        ctx.read("change_log"), ctx.read("commit_times"), ROW_KEY_COLUMNS
    )
    return with_hex_lsns(groups_df, "start_lsn", "group_lsn")


def sync_interval_savings(
    spark: SparkSession, folder: str, intervals: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compare how many rows would land at each sync interval (in hours), to help choose a schedule."""
    ctx = QueryContext(spark, folder)
    return traffic.compare_sync_intervals(
        ctx.read("change_log"), ctx.read("commit_times"), ROW_KEY_COLUMNS, intervals
    )


SYNC_INTERVAL_SAVINGS_SQL = " UNION ALL ".join(
    f"""SELECT {hours} AS interval_hours, count(*) AS runs, coalesce(sum(changes), 0)::BIGINT AS changes,
               coalesce(sum(ids), 0)::BIGINT AS landed, coalesce(max(ids), 0) AS largest_run
        FROM (SELECT count(*) AS changes, count(DISTINCT id) AS ids
              FROM {sql.CHANGES} JOIN commit_times USING (start_lsn) WHERE tran_end_time IS NOT NULL
              GROUP BY tran_end_time::DATE, hour(tran_end_time) // {hours})"""
    for hours in (1, 6, 24)
)


def merge_run_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report the change count and commit-to-merge latency of each past merge."""
    return traffic.summarize_merge_latency(
        QueryContext(spark, folder).read("landing_rows"), ROW_KEY_COLUMNS
    )


MERGE_RUN_LATENCY_SQL = f"""
SELECT * EXCLUDE (before), {sql.seconds("before", "merged_at")} AS gap_seconds
FROM (SELECT normalized_time AS merged_at, count(*) AS landed, count(DISTINCT id) AS ids,
             count(*) FILTER (cdc_operation = 1) AS deletes,
             (list(wait ORDER BY wait) FILTER (wait IS NOT NULL))[(count(wait) + 1) // 2] AS median_wait,
             max(wait) AS max_wait, lag(normalized_time) OVER (ORDER BY normalized_time) AS before
      FROM (SELECT *, {sql.seconds("change_datetime", "normalized_time")} AS wait FROM {sql.MERGED})
      GROUP BY normalized_time)"""
