"""Queries that replay stored tables through the streaming jobs.

The input arrives in several batches of files. The job stops after each batch and restarts from its
checkpoint for the next. Each query returns the job's output table after the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.lsn import with_hex_lsns
from wakeline.layout import LOG_ORDER
from wakeline.queries import sql
from wakeline.queries.works import (
    DATABASE,
    LINE_KEY_COLUMNS,
    MAIN_LINES,
    ROW_KEY_COLUMNS,
    QueryContext,
)
from wakeline.streaming.alerts import FeedMonitor
from wakeline.streaming.history import maintain_history
from wakeline.streaming.landing import append_changes_to_landing
from wakeline.streaming.replay import Replay
from wakeline.streaming.replica import apply_changes, merge_landing_stream
from wakeline.streaming.totals import count_by_hour, aggregate_transactions


def stream_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streamed change files to the replica without letting late-arriving changes overwrite newer ones."""
    ctx = QueryContext(spark, folder)
    replay = Replay(spark)
    replica = ctx.start_replica()
    replay.run(
        apply_changes(
            replay.stream(ctx.read("change_log")),
            replica,
            ctx.source("source_rows").spec,
        )
    )
    return replica.read()


STREAM_APPLY_SQL = sql.replaced("replica_rows", sql.latest_changes())


def stream_landing_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pending landing rows into the replica as they arrive, ordered by commit time alone."""
    ctx = QueryContext(spark, folder)
    replay = Replay(spark)
    replica = ctx.start_replica()
    replay.run(
        merge_landing_stream(
            replay.stream(ctx.read("landing_rows")), replica, ROW_KEY_COLUMNS
        )
    )
    return replica.read()


STREAM_LANDING_MERGE_SQL = sql.replaced(
    "replica_rows",
    sql.greatest(sql.PENDING, sql.LANDING_ORDER, where="cdc_operation IS NOT NULL"),
    sql.ROW_COLUMNS,
    operation="cdc_operation",
)


def stream_landing_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each ``wide_rows`` change to the landing table exactly once, with warehouse types and its commit time."""
    ctx = QueryContext(spark, folder)
    replay = Replay(spark)
    landing = ctx.warehouse.landing(MAIN_LINES)
    spec = ctx.source("wide_rows").spec
    replay.run(
        append_changes_to_landing(
            replay.stream(ctx.read("wide_changes")), ctx.extracts.commits, landing, spec
        )
    )
    return with_hex_lsns(landing.read(), "start_lsn", "seqval")


STREAM_LANDING_APPEND_SQL = f"""
SELECT {sql.text("start_lsn")} AS start_lsn, {sql.text("seqval")} AS seqval, operation::BIGINT AS cdc_operation,
       {sql.CONVERTED_LINE_COLUMNS}, date_trunc('millisecond', tran_end_time) AS change_datetime,
       NULL::TIMESTAMP AS normalized_time
FROM (SELECT DISTINCT * FROM wide_changes) LEFT JOIN commit_times USING (start_lsn)"""


def stream_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly counts of inserts, updates and deletes, ignoring duplicate changes."""
    ctx = QueryContext(spark, folder)
    replay = Replay(spark)
    counts_table = ctx.warehouse.table("hourly_changes")
    change_stream = replay.stream(ctx.read("change_log").select(*LOG_ORDER))
    replay.run(count_by_hour(change_stream, ctx.extracts.commits, counts_table))
    return counts_table.read()


STREAM_CHANGE_VOLUME_SQL = f"""
SELECT date_trunc('hour', tran_end_time) AS hour_start, count(*) FILTER (operation = 2) AS inserts,
       count(*) FILTER (operation = 4) AS updates, count(*) FILTER (operation = 1) AS deletes
FROM {sql.CHANGES} LEFT JOIN commit_times USING (start_lsn) GROUP BY hour_start"""


def stream_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each transaction once its changes and its commit record have arrived on their separate streams."""
    ctx = QueryContext(spark, folder)
    replay = Replay(spark)
    totals_table = ctx.warehouse.table("transaction_totals")
    change_stream = replay.stream(ctx.read("change_log").select(*LOG_ORDER))
    commit_stream = replay.stream(
        ctx.read("commit_times").select("start_lsn", "tran_end_time")
    )
    replay.run(aggregate_transactions(change_stream, commit_stream, totals_table))
    return with_hex_lsns(
        totals_table.read().drop("committed"), "start_lsn", "last_seqval"
    )


STREAM_TRANSACTION_TOTALS_SQL = f"""
SELECT {sql.text("start_lsn")} AS start_lsn, tran_end_time AS committed_at, count(*) AS changes,
       count(*) FILTER (operation = 1) AS deletes, {sql.text("max(seqval)")} AS last_seqval
FROM {sql.CHANGES} JOIN commit_times USING (start_lsn) GROUP BY start_lsn, tran_end_time"""


def stream_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a version history of ``wide_rows``, inserting late-arriving changes in log order."""
    ctx = QueryContext(spark, folder)
    replay = Replay(spark)
    history_table = ctx.warehouse.table("wide_rows_history")
    value_columns = ("qty", "amount", "is_open")
    change_stream = replay.stream(
        ctx.read("wide_changes").select(*LOG_ORDER, *LINE_KEY_COLUMNS, *value_columns)
    )
    replay.run(
        maintain_history(change_stream, history_table, LINE_KEY_COLUMNS, value_columns)
    )
    versions_df = history_table.read().selectExpr(
        *LINE_KEY_COLUMNS,
        "version",
        "bigint(qty) AS qty",
        "amount",
        "is_open",
        "start_lsn AS from_lsn",
        "to_lsn",
    )
    return with_hex_lsns(versions_df, "from_lsn", "to_lsn")


STREAM_ROW_HISTORY_SQL = f"""
SELECT id, line_no, count(*) FILTER (operation != 1) OVER by_key AS version, qty::BIGINT AS qty, amount, is_open,
       {sql.text("start_lsn")} AS from_lsn, {sql.text("lead(start_lsn) OVER by_key")} AS to_lsn
FROM (SELECT DISTINCT * FROM wide_changes)
WINDOW by_key AS (PARTITION BY id, line_no ORDER BY {sql.LOG_ORDER}) QUALIFY operation != 1"""


def stream_lag_alerts(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Monitor the stream and alert on late changes, missing commit times, an idle feed and stalled destinations."""
    ctx = QueryContext(spark, folder)
    replay = Replay(spark, deliveries)
    alerts_table = ctx.warehouse.table("feed_alerts")
    monitor = FeedMonitor(
        DATABASE,
        "source_rows",
        ctx.extracts.commits,
        ctx.start_control().read,
        alerts_table,
    )
    replay.run(
        monitor.watch(
            replay.stream(ctx.read("change_log").select("start_lsn"), in_order=True)
        )
    )
    return alerts_table.read()
