"""Change log queries: LSN ranges, net changes, commit times and per-key history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.functions.lsn import format_lsn, parse_lsn, with_hex_lsns
from wakeline.layout import LOG_ORDER, OPERATION
from wakeline.operators import changes, history
from wakeline.operators.chains import resolve_move_chains
from wakeline.operators.control import get_min_lsn, matches_table
from wakeline.plans.upkeep import trim_log
from wakeline.queries import sql
from wakeline.queries.works import (
    DATABASE,
    LINE_KEY_COLUMNS,
    LOGS,
    ROW_KEY_COLUMNS,
    ROW_VALUE_COLUMNS,
    QueryContext,
)
from wakeline.runtime import parallel_map, create_local_df, union_all

RANGE_FROM = "0x00007F9F005B9FF80001"
RANGE_TO = "0x000080AB0040F8000001"


def change_range(
    spark: SparkSession, folder: str, from_lsn: str = RANGE_FROM, to_lsn: str = RANGE_TO
) -> DataFrame:
    """Return the deduplicated changes between two LSNs (inclusive), given as hex strings."""
    log = changes.between(
        QueryContext(spark, folder).read("change_log"),
        parse_lsn(from_lsn),
        parse_lsn(to_lsn),
    )
    return with_hex_lsns(
        changes.deduplicate_changes(log.drop("update_mask")), "start_lsn", "seqval"
    )


CHANGE_RANGE_SQL = f"""
SELECT {sql.text("log.start_lsn")} AS start_lsn, {sql.text("seqval")} AS seqval, operation, {sql.ROW_COLUMNS}
FROM {sql.CHANGES} log WHERE log.start_lsn BETWEEN unhex('{RANGE_FROM[2:]}') AND unhex('{RANGE_TO[2:]}')"""


def net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest change for each id in the whole log, including deletes."""
    latest = changes.net_changes(
        QueryContext(spark, folder).read("change_log").drop("update_mask"),
        ROW_KEY_COLUMNS,
    )
    projected = latest.selectExpr(
        *ROW_KEY_COLUMNS,
        f"bigint(operation) AS {OPERATION}",
        "start_lsn",
        "seqval",
        *ROW_VALUE_COLUMNS,
    )
    return with_hex_lsns(projected, "start_lsn", "seqval")


NET_CHANGES_SQL = f"""
SELECT id, operation::BIGINT AS cdc_operation, {sql.text("start_lsn")} AS start_lsn, {sql.text("seqval")} AS seqval,
       time_created, str_field, float_field
FROM {sql.latest_changes()}"""


def net_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log's net effect on each id, distinguishing insert-then-delete from the delete of an existing row."""
    effects = changes.net_effects(
        QueryContext(spark, folder).read("change_log"), ROW_KEY_COLUMNS
    )
    return with_hex_lsns(effects, "first_lsn", "last_lsn")


NET_EFFECTS_SQL = f"""
SELECT id, CASE WHEN first(operation ORDER BY {sql.LOG_ORDER}) = 2
                THEN if(last(operation ORDER BY {sql.LOG_ORDER}) = 1, 'none', 'insert')
                ELSE if(last(operation ORDER BY {sql.LOG_ORDER}) = 1, 'delete', 'update') END AS effect,
       {sql.text("min(start_lsn)")} AS first_lsn, {sql.text("max(start_lsn)")} AS last_lsn
FROM change_log GROUP BY id"""


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the LSN range of ``commit_times`` and each log, and count the transactions above the high-water mark."""
    ctx = QueryContext(spark, folder)
    high_water_lsn = ctx.high_water_mark()
    lsn_ranges = union_all(
        changes.summarize_log_range(ctx.read(name), high_water_lsn).select(
            lit(name).alias("log_name"), "*"
        )
        for name in ("commit_times", *LOGS.values())
    )
    return with_hex_lsns(lsn_ranges, "low_lsn", "high_lsn")


HIGH_WATER_MARK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS log_name, {sql.text("min(start_lsn)")} AS low_lsn, {sql.text("max(start_lsn)")} AS high_lsn,
               count(DISTINCT start_lsn) AS transactions,
               count(DISTINCT start_lsn) FILTER (start_lsn > {sql.HIGH_WATER_MARK}) AS beyond_mark
        FROM {name}"""
    for name in ("commit_times", *LOGS.values())
)


def commit_time_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change with its transaction's commit time, which is null if not recorded."""
    ctx = QueryContext(spark, folder)
    log = ctx.read("change_log").select(*LOG_ORDER, *ROW_KEY_COLUMNS)
    timestamped_changes = changes.with_commit_time(
        changes.deduplicate_changes(log), ctx.read("commit_times"), log
    )
    return with_hex_lsns(timestamped_changes, "start_lsn", "seqval")


COMMIT_TIME_LOOKUP_SQL = f"""
SELECT {sql.text("start_lsn")} AS start_lsn, {sql.text("seqval")} AS seqval, operation, id,
       tran_end_time AS change_datetime
FROM {sql.CHANGES} LEFT JOIN commit_times USING (start_lsn)"""


def commit_order_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids whose final state would be wrong if changes were ordered by commit time, and report the cause."""
    ctx = QueryContext(spark, folder)
    log = ctx.read("change_log")
    commits = ctx.read("commit_times")
    return with_hex_lsns(
        history.find_commit_order_inversions(
            log, commits, ROW_KEY_COLUMNS, ROW_VALUE_COLUMNS
        ),
        "last_lsn",
        "chosen_lsn",
    )


COMMIT_ORDER_INVERSIONS_SQL = f"""
WITH timed AS (
         SELECT *, if(operation = 1, NULL, (time_created, str_field, float_field)) AS outcome
         FROM change_log LEFT JOIN commit_times USING (start_lsn)),
     by_log AS {sql.latest_changes(log="timed")},
     by_time AS {sql.greatest("timed", "tran_end_time, operation, time_created, str_field, float_field, start_lsn")}
SELECT id, {sql.text("by_log.start_lsn")} AS last_lsn, {sql.text("by_time.start_lsn")} AS chosen_lsn,
       CASE WHEN by_log.tran_end_time IS NULL THEN 'undated'
            WHEN by_log.tran_end_time = by_time.tran_end_time THEN 'same_time' ELSE 'clock_set_back' END AS cause
FROM by_log JOIN by_time USING (id) WHERE by_log.outcome IS DISTINCT FROM by_time.outcome"""


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write an SCD Type 2 history table with every row version and its validity period."""
    ctx = QueryContext(spark, folder)
    versions = history.build_row_versions(
        ctx.read("change_log"),
        ctx.read("commit_times"),
        ROW_KEY_COLUMNS,
        ROW_VALUE_COLUMNS,
    )
    return ctx.warehouse.table("source_rows_history").overwrite(versions).rows.read()


ROW_HISTORY_SQL = f"""
SELECT id, count(*) FILTER (operation != 1) OVER by_id AS version, time_created, str_field, float_field,
       tran_end_time AS valid_from, lead(tran_end_time) OVER by_id AS valid_to,
       lead(id) OVER by_id IS NULL AS is_current
FROM {sql.CHANGES} LEFT JOIN commit_times USING (start_lsn)
WINDOW by_id AS (PARTITION BY id ORDER BY {sql.LOG_ORDER}) QUALIFY operation != 1"""


def column_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each update, return the columns written, the columns that changed, and the before and after values."""
    updates = history.audit_updates(
        QueryContext(spark, folder).read("change_log"),
        ROW_KEY_COLUMNS,
        [*ROW_KEY_COLUMNS, *ROW_VALUE_COLUMNS],
    )
    return with_hex_lsns(updates, "start_lsn", "seqval").selectExpr(
        "start_lsn",
        "seqval",
        "id",
        "before.str_field AS old_str",
        "str_field AS new_str",
        "before.float_field AS old_float",
        "float_field AS new_float",
        "changed_columns",
        "written_columns",
    )


COLUMN_CHANGE_AUDIT_SQL = f"""
WITH paired AS (
         SELECT *, lag(log) OVER (PARTITION BY id ORDER BY {sql.LOG_ORDER}) AS previous,
                ('0x' || right(hex(update_mask), 2))::INT AS mask
         FROM {sql.CHANGES} log),
     updates AS (SELECT *, if(previous.operation != 1, previous, NULL) AS old FROM paired WHERE operation = 4)
SELECT {sql.text("start_lsn")} AS start_lsn, {sql.text("seqval")} AS seqval, id,
       old.str_field AS old_str, str_field AS new_str, old.float_field AS old_float, float_field AS new_float,
       if(old IS NULL, NULL, concat_ws(',',
           if(old.time_created IS DISTINCT FROM time_created, 'time_created', NULL),
           if(old.str_field IS DISTINCT FROM str_field, 'str_field', NULL),
           if(old.float_field IS DISTINCT FROM float_field, 'float_field', NULL))) AS changed_columns,
       if(mask IS NULL, NULL, concat_ws(',',
           if(mask & 1 > 0, 'id', NULL), if(mask & 2 > 0, 'time_created', NULL),
           if(mask & 4 > 0, 'str_field', NULL), if(mask & 8 > 0, 'float_field', NULL))) AS written_columns
FROM updates"""


def log_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Detect CDC gaps by finding operations that cannot follow the previous operation on the same id."""
    sequence_breaks = history.find_sequence_breaks(
        QueryContext(spark, folder).read("change_log"), ROW_KEY_COLUMNS
    )
    return with_hex_lsns(sequence_breaks, "start_lsn", "seqval", "previous_lsn")


LOG_SEQUENCE_CHECK_SQL = f"""
SELECT {sql.text("start_lsn")} AS start_lsn, {sql.text("seqval")} AS seqval, operation, id, problem,
       {sql.text("previous_lsn")} AS previous_lsn
FROM (SELECT *, lag(start_lsn) OVER by_id AS previous_lsn,
             CASE WHEN operation = 2 AND lag(operation) OVER by_id IN (2, 4) THEN 'insert_of_live_row'
                  WHEN operation = 4 AND lag(operation) OVER by_id = 1 THEN 'update_of_deleted_row'
                  WHEN operation = 1 AND lag(operation) OVER by_id = 1 THEN 'delete_of_deleted_row' END AS problem
      FROM {sql.CHANGES} WINDOW by_id AS (PARTITION BY id ORDER BY {sql.LOG_ORDER}))
WHERE problem IS NOT NULL"""


def key_move_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each primary key change with the row's final key and the number of moves to reach it."""
    return with_hex_lsns(
        resolve_move_chains(QueryContext(spark, folder).read("change_log"), "id"),
        "start_lsn",
        "seqval",
    )


KEY_MOVE_CHAINS_SQL = f"""
WITH RECURSIVE
    key_moves AS (
        SELECT start_lsn, seqval, gone.id AS old_id, come.id AS new_id,
               row_number() OVER (ORDER BY start_lsn, seqval) AS place
        FROM {sql.CHANGES} gone JOIN {sql.CHANGES} come USING (start_lsn, seqval)
        WHERE gone.operation = 1 AND come.operation = 2 AND gone.id != come.id),
    linked AS (
        SELECT move.*, later.place AS successor
        FROM key_moves move ASOF LEFT JOIN key_moves later ON move.new_id = later.old_id AND move.place < later.place),
    walks AS (
        SELECT start_lsn, seqval, old_id, new_id, new_id AS final_id, 1::BIGINT AS moves, successor FROM linked
        UNION ALL
        SELECT walks.start_lsn, walks.seqval, walks.old_id, walks.new_id, linked.new_id, moves + 1, linked.successor
        FROM walks JOIN linked ON linked.place = walks.successor)
SELECT {sql.text("start_lsn")} AS start_lsn, {sql.text("seqval")} AS seqval, old_id, new_id, final_id, moves
FROM walks WHERE successor IS NULL"""


def log_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Write each log without duplicates or changes already consumed by its slowest active destination."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.warehouse

    def trim_table_log(table: str) -> tuple:
        min_synced_lsn = get_min_lsn(
            ctx.read("sync_control"), matches_table(DATABASE, table)
        )
        return (
            table,
            format_lsn(min_synced_lsn),
            *trim_log(
                ctx.read(LOGS[table]), min_synced_lsn, warehouse.table(LOGS[table])
            ),
        )

    schema = "table_name string, keep_from string, expired_rows bigint, repeated_rows bigint, kept_rows bigint"
    return create_local_df(spark, parallel_map(spark, trim_table_log, LOGS), schema)


LOG_CLEANUP_SQL = " UNION ALL ".join(
    f"""(WITH bound AS (SELECT min(last_lsn_synced) AS lsn FROM sync_control
                        WHERE database_name = 'works' AND table_name = '{table}' AND active = 1),
              needed AS (FROM {log} WHERE coalesce(start_lsn >= (FROM bound), true))
         SELECT '{table}' AS table_name, {sql.text("(FROM bound)")} AS keep_from,
                (SELECT count(*) FROM {log}) - count(*) AS expired_rows,
                count(*) - count(DISTINCT needed) AS repeated_rows, count(DISTINCT needed) AS kept_rows
         FROM needed)""" for table, log in LOGS.items()
)


def changes_with_parent_row(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ``wide_rows`` change to its parent row in ``source_rows`` as of the change's commit."""
    ctx = QueryContext(spark, folder)
    line_changes = ctx.read("wide_changes").select(*LOG_ORDER, *LINE_KEY_COLUMNS)
    joined = history.with_parent_rows(
        line_changes, ctx.read("change_log"), ROW_KEY_COLUMNS, ROW_VALUE_COLUMNS
    )
    return with_hex_lsns(joined, "start_lsn", "seqval", "parent_lsn")


CHANGES_WITH_PARENT_ROW_SQL = f"""
SELECT {sql.text("line.start_lsn")} AS start_lsn, {sql.text("line.seqval")} AS seqval, line.operation, line.id, line_no,
       if(parent.id IS NULL, 'unknown', if(parent.operation = 1, 'deleted', 'live')) AS parent_state,
       {sql.text("parent.start_lsn")} AS parent_lsn,
       {", ".join(f"if(parent_state = 'live', {name}, NULL) AS {name}" for name in ROW_VALUE_COLUMNS)}
FROM (SELECT DISTINCT {sql.LOG_ORDER}, id, line_no FROM wide_changes) line
ASOF LEFT JOIN {sql.latest_changes(keys="id, start_lsn")} parent
     ON line.id = parent.id AND line.start_lsn >= parent.start_lsn"""
