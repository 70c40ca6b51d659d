"""Landing table queries: ingestion, deduplication, validation and compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.functions.lsn import MIN_LSN, with_hex_lsns
from wakeline.layout import CHANGED_AT, LOG_ORDER, OPERATION
from wakeline.operators.changes import net_changes_with_commit_time, to_landing_rows
from wakeline.operators.landing import (
    find_changes_lost_by_partial_key,
    find_missing_landing_rows,
    audit_pending,
)
from wakeline.plans.fan_out import land_for_destinations
from wakeline.plans.incremental import land_changes
from wakeline.plans.record_load import load_records
from wakeline.plans.upkeep import compact_landing, quarantine_suspect_keys
from wakeline.queries import sql
from wakeline.queries.works import (
    LINE_KEY_COLUMNS,
    MAIN_LINES,
    MAIN_ROWS,
    NOW,
    ROW_KEY_COLUMNS,
    ROW_VALUE_COLUMNS,
    QueryContext,
)
from wakeline.runtime import create_empty_df, union_all
from wakeline.sources.records import write_records
from wakeline.sources.source import read_net_changes


def landing_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the latest unread change for each id to the landing table, and return the whole table."""
    ctx = QueryContext(spark, folder)
    landing = ctx.start_landing()
    from_lsn, to_lsn = ctx.unread_range(MAIN_ROWS)
    if from_lsn is not None:
        land_changes(ctx.source("source_rows"), landing, from_lsn, to_lsn)
    return landing.read()


LANDING_APPEND_SQL = f"FROM landing_rows UNION ALL FROM {sql.as_landing_rows(sql.latest_changes(sql.unread_condition(MAIN_ROWS)))}"


def multi_destination_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out unread ``source_rows`` changes to each destination's landing table, computing net changes only once."""
    ctx = QueryContext(spark, folder)
    source = ctx.source("source_rows")
    files_by_destination = land_for_destinations(
        source, ctx.read("sync_control"), ctx.warehouse
    )
    empty_df = create_empty_df(
        spark, source.spec.landing_schema.add("destination", "string")
    )
    extracts = (
        files.read().withColumn("destination", lit(name))
        for name, files in files_by_destination.items()
    )
    return union_all([empty_df, *extracts]).select(
        "destination", *ROW_KEY_COLUMNS, OPERATION, *ROW_VALUE_COLUMNS, CHANGED_AT
    )


_UNREAD_BY_DESTINATION = sql.latest_changes(
    log=f"starts JOIN change_log ON start_lsn BETWEEN lsn AND {sql.HIGH_WATER_MARK}",
    keys="destination, id",
)
MULTI_DESTINATION_EXTRACT_SQL = f"""
WITH starts AS (
    SELECT destination, min(last_lsn_synced) AS lsn FROM sync_control
    WHERE database_name = 'works' AND table_name = 'source_rows' AND active = 1 AND destination IS NOT NULL
    GROUP BY destination)
SELECT destination, id, cdc_operation, time_created, str_field, float_field, change_datetime
FROM {sql.as_landing_rows(_UNREAD_BY_DESTINATION, "destination,")}"""


def landing_latest_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending change that the next merge will use for each id, flagging ties."""
    latest_pending = audit_pending(
        QueryContext(spark, folder).read("landing_rows"), ROW_KEY_COLUMNS
    )
    return latest_pending.select(
        *ROW_KEY_COLUMNS,
        OPERATION,
        *ROW_VALUE_COLUMNS,
        CHANGED_AT,
        "pending_rows",
        "tied",
    )


LANDING_LATEST_PENDING_SQL = f"""
SELECT id, cdc_operation, time_created, str_field, float_field, change_datetime,
       (SELECT count(*) FROM {sql.PENDING} other WHERE other.id = winner.id) AS pending_rows,
       (SELECT count(*) > 1 FROM (SELECT DISTINCT * FROM {sql.PENDING}) other
        WHERE other.id = winner.id AND other.change_datetime IS NOT DISTINCT FROM winner.change_datetime) AS tied
FROM {sql.greatest(sql.PENDING, sql.LANDING_ORDER)} winner"""


def landing_mark_applied(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Mark the pending rows as merged at ``now``, and return the whole landing table."""
    landing = QueryContext(spark, folder).start_landing()
    return landing.mark_merged(landing.unsettled(), now).rows.read()


LANDING_MARK_APPLIED_SQL = f"""
SELECT * REPLACE (coalesce(normalized_time, {sql.NOW}) AS normalized_time) FROM landing_rows"""


def landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine ids with invalid or conflicting pending changes, stage the rest, and return the failed checks."""
    ctx = QueryContext(spark, folder)
    quarantine = ctx.warehouse.table("quarantine")
    batch = ctx.warehouse.table("batch_to_merge")
    return quarantine_suspect_keys(
        ctx.read("landing_rows"), ROW_KEY_COLUMNS, quarantine, batch
    )


LANDING_VALIDATION_SQL = f"""
SELECT id, bool_or(cdc_operation IS NULL OR cdc_operation NOT IN (1, 2, 4)) AS bad_operation,
       bool_or(change_datetime IS NULL) AS undated,
       count(DISTINCT (cdc_operation, time_created, str_field, float_field))
           FILTER (change_datetime = newest) > 1 AS conflicting,
       count(*) AS held_rows
FROM (SELECT *, max(change_datetime) OVER (PARTITION BY id) AS newest FROM {sql.PENDING})
GROUP BY id HAVING bad_operation OR undated OR conflicting"""


def landing_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the landing table to its distinct pending rows and the latest merged row for each id."""
    return compact_landing(
        QueryContext(spark, folder).start_landing(), ROW_KEY_COLUMNS
    ).rows.read()


LANDING_COMPACTION_SQL = f"""
SELECT DISTINCT * FROM {sql.PENDING}
UNION ALL FROM {sql.greatest(sql.MERGED, f"normalized_time, {sql.LANDING_ORDER}")}"""


def landing_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find net changes up to the last synced LSN that are missing from the landing table."""
    ctx = QueryContext(spark, folder)
    source = ctx.source("source_rows")
    synced_changes = read_net_changes(source, MIN_LSN, ctx.position(MAIN_ROWS))
    expected = to_landing_rows(synced_changes, source.spec, keep=["start_lsn"])
    missing = with_hex_lsns(
        find_missing_landing_rows(expected, ctx.read("landing_rows"), ROW_KEY_COLUMNS),
        "start_lsn",
    )
    return missing.select(
        *ROW_KEY_COLUMNS, OPERATION, "start_lsn", *ROW_VALUE_COLUMNS, CHANGED_AT
    )


LANDING_MISSED_CHANGES_SQL = f"""
SELECT id, cdc_operation, {sql.text("start_lsn")} AS start_lsn, time_created, str_field, float_field, change_datetime
FROM {sql.as_landing_rows(sql.latest_changes(f"start_lsn <= {sql.position(MAIN_ROWS)}"), "start_lsn,")} expected
WHERE NOT EXISTS (
    FROM landing_rows landed
    WHERE landed.id = expected.id AND landed.cdc_operation = expected.cdc_operation
      AND date_trunc('millisecond', landed.change_datetime) IS NOT DISTINCT FROM expected.change_datetime)"""


def composite_key_lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find unread ``wide_rows`` changes that a merge would lose if it deduplicated on id alone."""
    backlog, commits = QueryContext(spark, folder).backlog("wide_changes", MAIN_LINES)
    latest = net_changes_with_commit_time(
        backlog.select(*LOG_ORDER, *LINE_KEY_COLUMNS), commits, LINE_KEY_COLUMNS
    )
    return find_changes_lost_by_partial_key(
        latest.selectExpr(
            *LINE_KEY_COLUMNS, f"bigint(operation) AS {OPERATION}", CHANGED_AT
        ),
        *LINE_KEY_COLUMNS,
    )


COMPOSITE_KEY_LOST_CHANGES_SQL = f"""
SELECT id, line_no, operation::BIGINT AS cdc_operation, tran_end_time AS change_datetime,
       first_value(line_no) OVER (PARTITION BY id ORDER BY tran_end_time DESC NULLS LAST, line_no DESC) AS kept_line_no
FROM {sql.latest_changes(sql.unread_condition(MAIN_LINES), "wide_changes", "id, line_no")} LEFT JOIN commit_times USING (start_lsn)
QUALIFY line_no != kept_line_no"""


def record_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``source_rows`` as JSON Lines for a warehouse load, and return each record with its id and timestamp."""
    ctx = QueryContext(spark, folder)
    records_path = ctx.warehouse.path("records", "source_rows")
    write_records(ctx.read("source_rows"), records_path)
    lines = spark.read.text(records_path).selectExpr(
        "json_tuple(value, 'id', 'time_created') AS (id, time_text)", "value"
    )
    return lines.selectExpr("bigint(id) AS id", "time_text", "value AS record")


def wide_record_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``wide_rows`` as JSON Lines in warehouse types, load the files, and return each row with its raw JSON."""
    ctx = QueryContext(spark, folder)
    source = ctx.source("wide_rows", discover=True)
    warehouse = ctx.warehouse
    records_path = warehouse.path("records", "wide_rows")
    quarantine_path = warehouse.path("records", "rejected")
    write_records(source.spec.replica_rows(source.snapshot()), records_path)
    loaded = load_records(
        records_path,
        source.spec.replica_schema,
        warehouse.replica(MAIN_LINES),
        quarantine_path,
        "record",
    )
    return loaded.rows.read()
