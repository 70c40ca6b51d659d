"""DuckDB SQL fragments shared by the queries' SQL statements."""

from __future__ import annotations

from datetime import datetime

ROW_COLUMNS = "id, time_created, str_field, float_field"
CONVERTED_ROW_COLUMNS = "id, date_trunc('millisecond', time_created) AS time_created, str_field, float_field"
CONVERTED_LINE_COLUMNS = """id, line_no, qty::BIGINT AS qty, amount::VARCHAR::DOUBLE AS amount, ratio::DOUBLE AS ratio, is_open,
    due_date, slot_time[:15] AS slot_time, date_trunc('millisecond', edited_at) AS edited_at,
    sent_at[:23]::TIMESTAMP AS sent_at, row_guid, payload, note"""

NOW = "TIMESTAMP '2025-04-01 00:00:00'"
HIGH_WATER_MARK = "(SELECT max(start_lsn) FROM commit_times)"
LOG_ORDER = "start_lsn, seqval, operation"
LANDING_ORDER = "change_datetime, cdc_operation, time_created, str_field, float_field"

CHANGES = "(SELECT DISTINCT * FROM change_log)"
PENDING = "(SELECT * FROM landing_rows WHERE normalized_time IS NULL)"
MERGED = "(SELECT * FROM landing_rows WHERE normalized_time IS NOT NULL)"
SOURCE = f"(SELECT {CONVERTED_ROW_COLUMNS} FROM source_rows)"
REPLICA = f"(SELECT {CONVERTED_ROW_COLUMNS} FROM replica_rows)"


def text(lsn: str) -> str:
    """Build an expression that formats an LSN as a hex string."""
    return f"'0x' || hex({lsn})"


def elapsed_units(unit_micros: int, start: str, end: str) -> str:
    """Build an expression for the time between two timestamps in units of ``unit_micros``, rounded down."""
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    return f"({micros} - ({micros} % {unit_micros} + {unit_micros}) % {unit_micros}) // {unit_micros}"


def seconds(start: str, end: str) -> str:
    """Build an expression for the seconds between two timestamps, rounded down."""
    return elapsed_units(1_000_000, start, end)


def position(destination: str) -> str:
    """Build a subquery for the minimum synced LSN across a destination's active control rows."""
    return f"(SELECT min(last_lsn_synced) FROM sync_control WHERE active = 1 AND destination = '{destination}')"


def main_replication_lsn(table: str) -> str:
    """Build a subquery for a table's minimum synced LSN in ``main``, matching on database, table and destination."""
    return f"""(SELECT min(last_lsn_synced) FROM sync_control WHERE active = 1
                AND database_name = 'works' AND table_name = '{table}' AND destination = 'dw.main.{table}')"""


def main_unread_condition(table: str) -> str:
    """Build a predicate for the changes read by a table's next sync to the ``main`` dataset."""
    return f"start_lsn BETWEEN {main_replication_lsn(table)} AND {HIGH_WATER_MARK}"


def lsn_as_of(timestamp: datetime) -> str:
    """Build a subquery for the latest LSN committed at or before ``timestamp``."""
    return f"(SELECT max(start_lsn) FROM commit_times WHERE tran_end_time <= '{timestamp}')"


def unread_condition(destination: str) -> str:
    """Build a predicate for the changes read by a destination's next sync."""
    return f"start_lsn BETWEEN {position(destination)} AND {HIGH_WATER_MARK}"


def greatest(
    relation: str, order_by: str, keys: str = "id", where: str = "true"
) -> str:
    """Build a subquery for the top row per key, sorted by ``order_by`` descending with nulls last."""
    descending_order = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_by.split(", ")
    )
    return f"""(SELECT * FROM {relation} WHERE {where}
                QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {descending_order}) = 1)"""


def latest_changes(
    where: str = "true", log: str = "change_log", keys: str = "id"
) -> str:
    """Build a subquery for the latest change per key among those matching ``where``."""
    return greatest(log, LOG_ORDER, keys, where)


def as_landing_rows(changes: str, leading_columns: str = "") -> str:
    """Build a subquery that converts ``change_log`` rows to pending landing rows, with ``leading_columns`` first."""
    return f"""(SELECT {leading_columns} operation::BIGINT AS cdc_operation, {CONVERTED_ROW_COLUMNS},
                       date_trunc('millisecond', tran_end_time) AS change_datetime, NULL::TIMESTAMP AS normalized_time
                FROM {changes} LEFT JOIN commit_times USING (start_lsn))"""


def replaced(
    target: str,
    changes: str,
    columns: str = CONVERTED_ROW_COLUMNS,
    keys: str = "id",
    operation: str = "operation",
) -> str:
    """Build a query that applies upserts and deletes to ``target``, leaving at most one row per changed key."""
    return f"""SELECT kept.* FROM {target} kept ANTI JOIN {changes} changed USING ({keys})
               UNION ALL SELECT {columns} FROM {changes} WHERE {operation} != 1"""


def merged_into_replica(changes: str, inserted: str = "true") -> str:
    """Build a query for ``replica_rows`` after a three-clause MERGE, with ``inserted`` as the insert condition."""
    return f"""WITH winners AS {changes}
               SELECT * FROM replica_rows WHERE id NOT IN (SELECT id FROM winners WHERE cdc_operation IS NOT NULL)
               UNION ALL SELECT {ROW_COLUMNS} FROM winners JOIN (SELECT id FROM replica_rows) USING (id)
                         WHERE cdc_operation != 1
               UNION ALL SELECT {ROW_COLUMNS} FROM winners WHERE id NOT IN (SELECT id FROM replica_rows) AND {inserted}"""


PLANS = """(
    SELECT database_name, table_name, destination,
           count(*) FILTER (active = 1) AS active_rows,
           count(last_sync_end) FILTER (active = 1) AS unlocked_rows,
           max(last_lsn_synced) FILTER (active = 1 AND last_sync_end IS NOT NULL) AS unlocked_lsn,
           CASE WHEN destination IS NULL THEN 'REJECT'
                WHEN active_rows = 1 AND count(last_lsn_synced) FILTER (active = 1) = 0 THEN 'FULL'
                WHEN unlocked_rows = 1 AND unlocked_lsn IS NOT NULL THEN 'INCREMENTAL'
                ELSE 'REJECT' END AS mode
    FROM sync_control GROUP BY database_name, table_name, destination)"""


def run_plan(table: str, destination: str, mode: str) -> str:
    """Build a subquery that returns the replication's LSN if its next run uses ``mode``, and no rows otherwise."""
    replication_filter = f"database_name = 'works' AND table_name = '{table}' AND destination = '{destination}'"
    return f"(SELECT unlocked_lsn FROM {PLANS} WHERE {replication_filter} AND mode = '{mode}')"
