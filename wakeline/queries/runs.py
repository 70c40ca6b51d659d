"""End-to-end replication queries: full loads, incremental syncs, restarts and multi-destination syncs."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wakeline.functions.lsn import collect_lsn, format_lsn, with_hex_lsns
from wakeline.functions.times import time_literal
from wakeline.operators.control import (
    FULL,
    INCREMENTAL,
    filter_active,
    get_destinations,
    matches_destination,
)
from wakeline.operators.landing import pending
from wakeline.operators.merge import MergeRule
from wakeline.plans.catch_up import catch_up_daily, catch_up_in_batches
from wakeline.plans.fleet import sync_fleet
from wakeline.plans.full_load import copy_snapshot
from wakeline.plans.incremental import Step
from wakeline.plans.merging import merge_pending
from wakeline.plans.reload import reload_expired
from wakeline.plans.roll_forward import load_and_catch_up
from wakeline.plans.sync import RunRefused
from wakeline.queries import sql
from wakeline.queries.works import (
    DATABASE,
    MAIN_LINES,
    MAIN_ROWS,
    NOW,
    PROJECT,
    QueryContext,
)
from wakeline.runtime import create_empty_df, parallel_map, create_local_df, union_all

CATCH_UP_BATCHES = 16

# Default start of the source's log retention window.
LOG_KEPT_FROM = datetime(2025, 3, 27)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load of ``source_rows`` and return the new replica with the LSN that later runs resume from.

    The result is empty unless the control table calls for an initial load.
    """
    replica_df, synced_lsn = _first_load(QueryContext(spark, folder), "source_rows")
    return replica_df.withColumn(
        "synced_lsn", lit(format_lsn(synced_lsn)).cast("string")
    )


FULL_REFRESH_SQL = f"""
SELECT *, {sql.text(sql.HIGH_WATER_MARK)} AS synced_lsn FROM {sql.SOURCE}
WHERE EXISTS {sql.run_plan("source_rows", "dw.fresh.source_rows", "FULL")}"""


def wide_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load of ``wide_rows`` into a new replica, converting each column to its warehouse type."""
    replica_df, _ = _first_load(QueryContext(spark, folder), "wide_rows")
    return replica_df


WIDE_FULL_REFRESH_SQL = f"""
SELECT {sql.CONVERTED_LINE_COLUMNS} FROM wide_rows WHERE EXISTS {sql.run_plan("wide_rows", "dw.fresh.wide_rows", "FULL")}"""


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Land the changes since the last synced LSN, merge all pending rows and return the replica.

    Uses the literal three-clause MERGE. If the run is rejected, the replica is unchanged.
    """
    ctx = QueryContext(spark, folder)
    source = ctx.source("source_rows")
    replica = ctx.start_replica()
    ctx.start_landing()
    with suppress(RunRefused):
        ctx.replicator(MergeRule.LITERAL).sync_table(
            source, PROJECT, "main", modes=[INCREMENTAL]
        )
    return replica.read()


_MAIN_PLAN = sql.run_plan("source_rows", MAIN_ROWS, "INCREMENTAL")
_PENDING_AFTER_LANDING = f"""(
    SELECT *, 1 AS of_this_run FROM {sql.as_landing_rows(sql.latest_changes(f"start_lsn BETWEEN {_MAIN_PLAN} AND {sql.HIGH_WATER_MARK}"))}
    UNION ALL SELECT *, 0 FROM {sql.PENDING} WHERE EXISTS {_MAIN_PLAN})"""
_ORDER_AFTER_LANDING = (
    "change_datetime, of_this_run, cdc_operation, time_created, str_field, float_field"
)
INCREMENTAL_SYNC_SQL = sql.merged_into_replica(
    sql.greatest(_PENDING_AFTER_LANDING, _ORDER_AFTER_LANDING)
)


def wide_incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally sync a replica of ``wide_rows``, matching on the composite key at every step.

    Takes over any stale lock left by an interrupted run. If no LSN is stored, the log is not read.
    """
    ctx = QueryContext(spark, folder)
    source = ctx.source("wide_rows")
    replica = ctx.warehouse.replica(MAIN_LINES)
    copy_snapshot(source, replica)
    with suppress(RunRefused):
        ctx.replicator().resume(
            source, MAIN_LINES, scope=matches_destination(MAIN_LINES)
        )
    return replica.read()


WIDE_INCREMENTAL_SYNC_SQL = sql.replaced(
    f"(SELECT {sql.CONVERTED_LINE_COLUMNS} FROM wide_rows)",
    sql.latest_changes(sql.unread_condition(MAIN_LINES), "wide_changes", "id, line_no"),
    sql.CONVERTED_LINE_COLUMNS,
    "id, line_no",
)


def incremental_sync_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and restart an incremental sync after each of the land, merge and mark steps.

    Each restart relies only on the state persisted in the tables, and the final replica matches an
    uninterrupted run. If no LSN is stored, the log is not read and only previously landed rows are merged.
    """
    ctx = QueryContext(spark, folder)
    replica = ctx.start_replica()
    landing = ctx.start_landing()
    replicator = ctx.replicator()
    source = ctx.source("source_rows")
    try:
        for step in (Step.LANDED, Step.MERGED, Step.MARKED, Step.RELEASED):
            replicator.resume(
                source, MAIN_ROWS, until=step, scope=matches_destination(MAIN_ROWS)
            )
    except RunRefused:
        merge_pending(replica, landing, source.spec.keys, NOW)
    return replica.read()


INCREMENTAL_SYNC_RESTART_SQL = f"""
WITH logged AS (SELECT operation, {sql.CONVERTED_ROW_COLUMNS} FROM {sql.latest_changes(sql.unread_condition(MAIN_ROWS))}),
     landed AS {sql.greatest(sql.PENDING, sql.LANDING_ORDER, where="cdc_operation IS NOT NULL")},
     changes AS (FROM logged UNION ALL SELECT cdc_operation, {sql.ROW_COLUMNS} FROM landed ANTI JOIN logged USING (id))
{sql.replaced("replica_rows", "changes", sql.ROW_COLUMNS)}"""


def sync_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Sync each destination of ``source_rows`` in the mode set by its control rows, and report the results."""
    ctx = QueryContext(spark, folder)
    replicator = ctx.replicator(MergeRule.LITERAL)
    destinations = get_destinations(
        replicator.control.read(), DATABASE, "source_rows"
    ).collect()
    replicas = {
        row.destination: ctx.start_replica(row.destination) for row in destinations
    }
    run_records = (
        (
            report.replication.destination,
            report.mode,
            report.rows_read,
            format_lsn(report.synced_lsn),
        )
        for report in replicator.sync_destinations(ctx.source("source_rows"))
    )
    runs_df = create_local_df(
        spark,
        run_records,
        "destination string, mode string, rows_read bigint, synced_lsn string",
    )
    report_df = _with_row_count(
        runs_df,
        "replica_count",
        {name: table.read() for name, table in replicas.items()},
    )
    return report_df.select(
        "destination", "mode", "rows_read", "replica_count", "synced_lsn"
    )


SYNC_DESTINATIONS_SQL = f"""
WITH plans AS (
         FROM {sql.PLANS} WHERE database_name = 'works' AND table_name = 'source_rows' AND destination IS NOT NULL),
     held AS (SELECT id, count(*) AS copies FROM replica_rows GROUP BY id),
     landed AS (
         SELECT destination, count(*) AS changes,
                sum(CASE WHEN copies IS NULL THEN 1 WHEN operation = 1 THEN -copies ELSE 0 END) AS growth
         FROM {sql.latest_changes(f"start_lsn <= {sql.HIGH_WATER_MARK}")} LEFT JOIN held USING (id)
         JOIN plans ON mode = 'INCREMENTAL' AND start_lsn >= unlocked_lsn
         GROUP BY destination)
SELECT destination, mode,
       if(mode = 'FULL', (SELECT count(*) FROM source_rows), coalesce(changes, 0)) AS rows_read,
       if(mode = 'FULL', (SELECT count(*) FROM source_rows),
          (SELECT count(*) FROM replica_rows) + coalesce(growth, 0))::BIGINT AS replica_count,
       if(mode = 'REJECT', NULL, {sql.text(sql.HIGH_WATER_MARK)}) AS synced_lsn
FROM plans LEFT JOIN landed USING (destination)"""


def scheduled_sync_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up the replica with one incremental sync per day, and return the metrics for each run."""
    ctx = QueryContext(spark, folder)
    ctx.start_replica()
    replicator = ctx.replicator(MergeRule.LITERAL)
    source = ctx.source("source_rows")
    runs_by_date = catch_up_daily(
        replicator, source, MAIN_ROWS, matches_destination(MAIN_ROWS)
    )
    run_records = (
        (run_date, run.batch.from_lsn, run.batch.to_lsn, run.batch.changes)
        + (run.inserted, run.updated, run.deleted, run.replica_rows)
        for run_date, run in runs_by_date.items()
    )
    schema = """run_date date, from_lsn string, to_lsn string, landed bigint,
                inserted bigint, updated bigint, deleted bigint, replica_count bigint"""
    return create_local_df(spark, run_records, schema)


SCHEDULED_SYNC_RUNS_SQL = f"""
WITH RECURSIVE
    days AS (
        SELECT tran_end_time::DATE AS run_date, max(max(start_lsn)) OVER (ORDER BY run_date) AS high
        FROM commit_times WHERE start_lsn > {sql.position(MAIN_ROWS)} AND tran_end_time IS NOT NULL GROUP BY run_date),
    runs AS (SELECT *, coalesce(lag(high) OVER (ORDER BY run_date), {sql.position(MAIN_ROWS)}) AS low FROM days),
    landed AS (
        SELECT run_date, id, operation, row_number() OVER (PARTITION BY id ORDER BY run_date) AS turn
        FROM {sql.latest_changes(log="runs JOIN change_log ON start_lsn BETWEEN low AND high", keys="run_date, id")}),
    steps AS (
        SELECT id, 0::BIGINT AS turn, NULL::DATE AS run_date, 0::BIGINT AS held_before, count(held.id) AS held_after
        FROM (SELECT DISTINCT id FROM landed) LEFT JOIN replica_rows held USING (id) GROUP BY id
        UNION ALL
        SELECT steps.id, landed.turn, landed.run_date, held_after,
               CASE WHEN held_after = 0 THEN 1 WHEN operation = 1 THEN 0 ELSE held_after END
        FROM steps JOIN landed ON landed.id = steps.id AND landed.turn = steps.turn + 1)
SELECT run_date, {sql.text("low")} AS from_lsn, {sql.text("high")} AS to_lsn, count(id) AS landed,
       count(*) FILTER (held_before = 0) AS inserted,
       count(*) FILTER (held_before = held_after) AS updated,
       count(*) FILTER (held_after = 0) AS deleted,
       ((SELECT count(*) FROM replica_rows)
        + sum(coalesce(sum(held_after - held_before), 0)) OVER (ORDER BY run_date))::BIGINT AS replica_count
FROM runs LEFT JOIN steps USING (run_date) GROUP BY run_date, low, high"""


def batched_catch_up(
    spark: SparkSession, folder: str, batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Process the backlog in roughly equal batches, saving the LSN after each, and return the replica."""
    ctx = QueryContext(spark, folder)
    replica = ctx.start_replica()
    replicator = ctx.replicator(MergeRule.LITERAL)
    scope = ctx.own_rows("source_rows")
    catch_up_in_batches(
        replicator,
        ctx.source("source_rows"),
        MAIN_ROWS,
        batches,
        scope,
        up_to_mark=False,
    )
    synced_lsn = lit(format_lsn(replicator.control.position(scope))).cast("string")
    return (
        replica.read()
        .withColumn("synced_lsn", synced_lsn)
        .where("synced_lsn IS NOT NULL")
    )


BATCHED_CATCH_UP_SQL = f"""
WITH RECURSIVE
    sizes AS (SELECT start_lsn, count(*) AS size FROM {sql.CHANGES} WHERE {sql.main_unread_condition("source_rows")} GROUP BY ALL),
    numbered AS (
        SELECT start_lsn,
               {CATCH_UP_BATCHES} * (sum(size) OVER (ORDER BY start_lsn) - size) // sum(size) OVER () AS batch
        FROM sizes),
    runs AS (
        SELECT batch, max(start_lsn) AS high,
               coalesce(lag(max(start_lsn)) OVER (ORDER BY batch), {sql.main_replication_lsn("source_rows")}) AS low
        FROM numbered GROUP BY batch),
    landed AS (
        SELECT {sql.CONVERTED_ROW_COLUMNS}, operation, row_number() OVER (PARTITION BY id ORDER BY batch) AS turn
        FROM {sql.latest_changes(log="runs JOIN change_log ON start_lsn BETWEEN low AND high", keys="batch, id")}),
    steps AS (
        SELECT id, 0::BIGINT AS turn, count(held.id) AS copies
        FROM (SELECT DISTINCT id FROM landed) LEFT JOIN replica_rows held USING (id) GROUP BY id
        UNION ALL
        SELECT steps.id, landed.turn, CASE WHEN copies = 0 THEN 1 WHEN operation = 1 THEN 0 ELSE copies END
        FROM steps JOIN landed ON landed.id = steps.id AND landed.turn = steps.turn + 1),
    merged AS (
        FROM replica_rows ANTI JOIN landed USING (id)
        UNION ALL SELECT {sql.ROW_COLUMNS} FROM {sql.greatest("landed", "turn")} JOIN steps USING (id, turn), range(copies))
SELECT *, {sql.text(f"coalesce((SELECT max(high) FROM runs), {sql.main_replication_lsn('source_rows')})")} AS synced_lsn
FROM merged WHERE {sql.main_replication_lsn("source_rows")} IS NOT NULL"""


def replica_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Register the replica and landing table in Spark SQL, run an incremental sync and query both by name."""
    ctx = QueryContext(spark, folder)
    ctx.start_replica()
    replica_name, landing_name = ctx.warehouse.publish(MAIN_ROWS)
    with suppress(RunRefused):
        replicator = ctx.replicator(MergeRule.LITERAL)
        replicator.resume(
            ctx.source("source_rows"), MAIN_ROWS, scope=ctx.own_rows("source_rows")
        )
    return spark.sql(
        f"SELECT held.*, cdc_operation FROM {replica_name} held LEFT JOIN {landing_name} log ON held.id = log.id"
    )


LANDED_BY_ONE_RUN = sql.as_landing_rows(
    sql.latest_changes(sql.main_unread_condition("source_rows"))
)
REPLICA_PUBLISH_SQL = f"""
SELECT held.*, cdc_operation
FROM ({sql.merged_into_replica(LANDED_BY_ONE_RUN)}) held LEFT JOIN {LANDED_BY_ONE_RUN} landed USING (id)"""


def expired_position_reload(
    spark: SparkSession, folder: str, log_kept_from: datetime = LOG_KEPT_FROM
) -> DataFrame:
    """Reload the destinations of ``source_rows`` whose position is older than the log, and report on each.

    Every destination starts with copies of the replica and the landing table, whose space a reload frees.
    """
    ctx = QueryContext(spark, folder)
    replicator = ctx.replicator()
    warehouse = ctx.warehouse
    destinations = [
        name
        for (name,) in get_destinations(
            filter_active(replicator.control.read()), DATABASE, "source_rows"
        ).collect()
    ]
    copy_tasks = [(warehouse.replica(name), "replica_rows") for name in destinations]
    copy_tasks += [(warehouse.landing(name), "landing_rows") for name in destinations]
    parallel_map(spark, lambda task: task[0].overwrite(ctx.read(task[1])), copy_tasks)

    retained_commits_df = ctx.read("commit_times").where(
        col("tran_end_time") >= time_literal(log_kept_from)
    )
    reports = reload_expired(
        replicator,
        ctx.source("source_rows"),
        collect_lsn(retained_commits_df, F.min("start_lsn")),
    )
    runs_df = create_local_df(
        spark, reports, "destination string, action string, synced_lsn binary"
    )
    runs_df = _with_row_count(
        runs_df,
        "replica_count",
        {name: warehouse.replica(name).read() for name in destinations},
    )
    runs_df = _with_row_count(
        runs_df,
        "pending_rows",
        {name: pending(warehouse.landing(name).read()) for name in destinations},
    )
    report_df = runs_df.select(
        "destination", "action", "replica_count", "pending_rows", "synced_lsn"
    )
    return with_hex_lsns(report_df, "synced_lsn")


EXPIRED_POSITION_RELOAD_SQL = f"""
WITH destinations AS (
         SELECT destination, min(last_lsn_synced) AS position, count(*) = 1 AND count(last_sync_end) = 1 AS idle
         FROM sync_control
         WHERE database_name = 'works' AND table_name = 'source_rows' AND active = 1 AND destination IS NOT NULL
         GROUP BY destination),
     kept AS (SELECT min(start_lsn) AS log_start FROM commit_times WHERE tran_end_time >= '{LOG_KEPT_FROM}')
SELECT destination, CASE WHEN position < log_start THEN if(idle, 'RELOAD', 'REJECT') ELSE 'KEEP' END AS action,
       if(action = 'RELOAD', (SELECT count(*) FROM source_rows), (SELECT count(*) FROM replica_rows)) AS replica_count,
       if(action = 'RELOAD', 0, (SELECT count(*) FROM {sql.PENDING})) AS pending_rows,
       {sql.text(f"if(action = 'RELOAD', {sql.HIGH_WATER_MARK}, position)")} AS synced_lsn
FROM destinations, kept"""


def first_load_then_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a replica from a snapshot taken during concurrent writes, then replay the change log onto it."""
    ctx = QueryContext(spark, folder)
    return load_and_catch_up(
        ctx.source("source_rows"), ctx.warehouse.replica(MAIN_ROWS)
    ).rows.read()


FIRST_LOAD_THEN_CATCH_UP_SQL = sql.replaced(
    sql.SOURCE, sql.latest_changes(f"start_lsn <= {sql.HIGH_WATER_MARK}")
)


def fleet_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate every active table using its discovered schema, key and sync mode, and report the results.

    A replication that cannot run is reported as skipped, with the reason.
    """
    ctx = QueryContext(spark, folder)
    return with_hex_lsns(
        sync_fleet(ctx.replicator(refuse_expired=True), ctx.extracts), "synced_lsn"
    )


def _first_load(ctx: QueryContext, table: str) -> tuple[DataFrame, bytes | None]:
    """Load a table into the ``fresh`` dataset and return its replica and synced LSN (empty and None if rejected)."""
    source = ctx.source(table, discover=True)
    try:
        report = ctx.replicator().sync_table(source, PROJECT, "fresh", modes=[FULL])
    except RunRefused:
        return create_empty_df(ctx.spark, source.spec.replica_schema), None
    return (
        ctx.warehouse.replica(report.replication.destination).read(),
        report.synced_lsn,
    )


def _with_row_count(
    runs_df: DataFrame, name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add column ``name`` to ``runs_df`` with the row count of the table for each ``destination``."""
    indicator_dfs = [
        df.select(lit(key).alias("destination"), lit(1).alias("row"))
        for key, df in tables.items()
    ]
    grouped = union_all(
        [runs_df.select("destination", lit(0).alias("row")), *indicator_dfs]
    ).groupBy("destination")
    return runs_df.join(grouped.agg(F.sum("row").alias(name)), "destination")
