"""Control table queries: run planning, lock management, conflict detection and replication lag."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wakeline.functions.lsn import lsn_literal, with_hex_lsns
from wakeline.layout import REPLICATION_KEY
from wakeline.operators import control, health
from wakeline.queries import sql
from wakeline.queries.works import DATABASE, NOW, PROJECT, QueryContext

LOCK_TIMEOUT = timedelta(hours=6)


def control_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the next run of each replication: full load, incremental or rejected."""
    ctx = QueryContext(spark, folder)
    to_lsn = when(col("mode") != control.REJECT, lsn_literal(ctx.high_water_mark()))
    plans = control.plan_runs(ctx.read("sync_control")).select(
        *REPLICATION_KEY,
        "active_rows",
        "unlocked_rows",
        "mode",
        "from_lsn",
        to_lsn.alias("to_lsn"),
        "write_table",
    )
    return with_hex_lsns(plans, "from_lsn", "to_lsn")


CONTROL_PLAN_SQL = f"""
SELECT database_name, table_name, destination, active_rows, unlocked_rows, mode,
       if(mode = 'INCREMENTAL', {sql.text("unlocked_lsn")}, NULL) AS from_lsn,
       if(mode = 'REJECT', NULL, {sql.text(sql.HIGH_WATER_MARK)}) AS to_lsn,
       CASE mode WHEN 'FULL' THEN destination WHEN 'INCREMENTAL' THEN destination || '_changes' END AS write_table
FROM {sql.PLANS}"""


def control_acquire(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Lock every idle, active replication, and return the control table with those rows flagged."""
    updated_control = (
        QueryContext(spark, folder)
        .start_control()
        .update(lambda df: control.acquire_locks(df, now))
    )
    return with_hex_lsns(updated_control, "last_lsn_synced")


CONTROL_ACQUIRE_SQL = f"""
SELECT * REPLACE ({sql.text("last_lsn_synced")} AS last_lsn_synced,
                  if(acquired, {sql.NOW}, last_sync_start) AS last_sync_start,
                  if(acquired, NULL, last_sync_end) AS last_sync_end)
FROM (SELECT *, (active = 1 AND destination IS NOT NULL AND last_sync_end IS NOT NULL) IS TRUE AS acquired
      FROM sync_control)"""


def control_release(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Release the database's locks at its high-water mark, and return the control table with those rows flagged."""
    ctx = QueryContext(spark, folder)
    updated_control = ctx.start_control().release(
        {ctx.high_water_mark(): col("database_name") == DATABASE}, now
    )
    return with_hex_lsns(updated_control, "last_lsn_synced")


CONTROL_RELEASE_SQL = f"""
SELECT * REPLACE ({sql.text(f"if(released, {sql.HIGH_WATER_MARK}, last_lsn_synced)")} AS last_lsn_synced,
                  if(released, {sql.NOW}, last_sync_end) AS last_sync_end)
FROM (SELECT *, (database_name = 'works' AND active = 1 AND destination IS NOT NULL AND last_sync_end IS NULL)
                IS TRUE AS released
      FROM sync_control)"""


def control_reset_stale_locks(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    timeout: timedelta = LOCK_TIMEOUT,
) -> DataFrame:
    """Release stale locks left by failed runs, and return the affected rows with their lock durations."""
    return with_hex_lsns(
        QueryContext(spark, folder).start_control().reset_stale_locks(now, timeout),
        "last_lsn_synced",
    )


CONTROL_RESET_STALE_LOCKS_SQL = f"""
SELECT * REPLACE ({sql.text("last_lsn_synced")} AS last_lsn_synced, {sql.NOW} AS last_sync_end),
       {sql.seconds("last_sync_start", sql.NOW)} AS held_seconds
FROM (FROM sync_control
      WHERE active = 1 AND last_sync_end IS NULL AND last_sync_start < {sql.NOW} - INTERVAL 6 HOUR)"""


def control_register(
    spark: SparkSession, folder: str, project: str = PROJECT, dataset: str = "main"
) -> DataFrame:
    """Add a control row for each unregistered CDC-enabled table, and return the new rows."""
    ctx = QueryContext(spark, folder)
    new_rows = ctx.start_control().register(
        ctx.read("catalog_tables"), DATABASE, project, dataset
    )
    return with_hex_lsns(new_rows, "last_lsn_synced")


CONTROL_REGISTER_SQL = """
SELECT DISTINCT 'works' AS database_name, table_name, NULL::VARCHAR AS last_lsn_synced,
       'dw.main.' || table_name AS destination,
       1 AS active, NULL::TIMESTAMP AS last_sync_start, NULL::TIMESTAMP AS last_sync_end
FROM catalog_tables
WHERE is_tracked_by_cdc AND table_name NOT IN (SELECT table_name FROM sync_control WHERE database_name = 'works')"""


def control_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find active replications that cannot run or would overwrite each other's tables, one row per problem."""
    ctx = QueryContext(spark, folder)
    return health.find_replication_conflicts(
        ctx.read("sync_control"), ctx.read("catalog_tables"), DATABASE
    )


CONTROL_CONFLICTS_SQL = """
WITH live AS (SELECT database_name, table_name, destination FROM sync_control WHERE active = 1)
SELECT *, 'duplicate' AS problem FROM live GROUP BY ALL HAVING count(*) > 1
UNION SELECT *, 'no_destination' FROM live WHERE destination IS NULL
UNION SELECT *, 'shared_destination' FROM live WHERE EXISTS (
    FROM live other WHERE other.destination = live.destination
    AND (other.database_name != live.database_name OR other.table_name != live.table_name))
UNION SELECT *, 'landing_clash' FROM live WHERE destination IN (SELECT destination || '_changes' FROM live)
UNION SELECT *, 'unknown_table' FROM live
      WHERE database_name = 'works' AND table_name NOT IN (SELECT table_name FROM catalog_tables)"""


def replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report each replication's lag, flagging those that need a full load because their LSN has expired."""
    ctx = QueryContext(spark, folder)
    replications = ctx.read("sync_control").where(col("database_name") == DATABASE)
    return with_hex_lsns(
        health.replication_lag(replications, ctx.read("commit_times")), "stored_lsn"
    )


REPLICATION_LAG_SQL = f"""
WITH positions AS (
         SELECT table_name, destination, min(last_lsn_synced) AS lsn FROM sync_control
         WHERE database_name = 'works' AND active = 1 GROUP BY table_name, destination),
     measured AS (
         SELECT *, (SELECT count(*) FROM commit_times WHERE start_lsn > lsn) AS later_commits,
                (SELECT arg_max(tran_end_time, start_lsn) FROM commit_times
                 WHERE start_lsn <= lsn AND tran_end_time IS NOT NULL) AS synced_until,
                (SELECT max(tran_end_time) FROM commit_times) AS newest
         FROM positions)
SELECT table_name, destination, {sql.text("lsn")} AS stored_lsn,
       CASE WHEN lsn IS NULL THEN 'never' WHEN lsn < (SELECT min(start_lsn) FROM commit_times) THEN 'expired'
            WHEN lsn > {sql.HIGH_WATER_MARK} THEN 'ahead' WHEN lsn = {sql.HIGH_WATER_MARK} THEN 'current' ELSE 'behind' END AS status,
       if(lsn IS NULL, NULL, later_commits) AS commits_behind, synced_until,
       {sql.seconds("synced_until", "newest")} AS lag_seconds
FROM measured"""
