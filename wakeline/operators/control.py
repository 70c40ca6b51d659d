"""Run planning and state transitions on the control table, for any number of replications at once.

A replication maps a source table to one destination. Only rows with ``active = 1`` are eligible to run.
A row is locked while ``last_sync_end`` is null, and ``last_lsn_synced`` is null until its initial load.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when
from pyspark.sql.types import StringType

from wakeline.functions.lsn import collect_lsn, hex_to_lsn
from wakeline.functions.times import seconds_between, time_literal
from wakeline.layout import CONTROL_SCHEMA, LANDING_SUFFIX, REPLICATION_KEY

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"
REJECT = "REJECT"


def filter_active(control: DataFrame) -> DataFrame:
    """Return the active control rows."""
    return control.where("active = 1")


def matches_table(database: str, table: str) -> Column:
    """Return a predicate matching the control rows of a source table."""
    return (col("database_name") == database) & (col("table_name") == table)


def matches_destination(destination: str) -> Column:
    """Return a predicate matching the control rows that write to ``destination``."""
    return col("destination") == destination


def get_destinations(control: DataFrame, database: str, table: str) -> DataFrame:
    """Return the distinct non-null destinations of a source table, including inactive ones."""
    return (
        control.where(matches_table(database, table))
        .select("destination")
        .dropna()
        .distinct()
    )


def get_min_lsn(control: DataFrame, scope: Column) -> bytes | None:
    """Return the minimum synced LSN of the active rows in ``scope``. Reading from it skips no changes."""
    return collect_lsn(filter_active(control).where(scope), F.min("last_lsn_synced"))


def plan_runs(control: DataFrame) -> DataFrame:
    """Plan the next run of each replication: its ``mode``, starting LSN and target table.

    A single active row with no LSN gets a full load, even if it is locked, because a full load is
    safe to rerun. A single unlocked active row with an LSN gets an incremental run. Anything else
    is rejected, with the reason in ``refusal``.
    """
    unlocked_sql = "active = 1 AND last_sync_end IS NOT NULL"
    counts_df = control.groupBy(*REPLICATION_KEY).agg(
        expr("count_if(active = 1) AS active_rows"),
        expr(f"count_if({unlocked_sql}) AS unlocked_rows"),
        expr("count_if(active = 1 AND last_lsn_synced IS NULL) AS unloaded_rows"),
        expr(f"max(last_lsn_synced) FILTER (WHERE {unlocked_sql}) AS unlocked_lsn"),
    )
    mode_sql = f"""CASE WHEN destination IS NULL THEN '{REJECT}'
                    WHEN active_rows = 1 AND unloaded_rows = 1 THEN '{FULL}'
                    WHEN unlocked_rows = 1 AND unlocked_lsn IS NOT NULL THEN '{INCREMENTAL}'
                    ELSE '{REJECT}' END"""
    reject_reason_sql = f"""CASE WHEN mode != '{REJECT}' THEN NULL
                       WHEN destination IS NULL THEN 'no_destination'
                       WHEN active_rows = 0 THEN 'inactive'
                       WHEN active_rows > 1 THEN 'ambiguous'
                       ELSE 'locked' END"""
    return counts_df.withColumn("mode", expr(mode_sql)).selectExpr(
        *REPLICATION_KEY,
        "active_rows",
        "unlocked_rows",
        "mode",
        f"if(mode = '{INCREMENTAL}', unlocked_lsn, NULL) AS from_lsn",
        f"""CASE mode WHEN '{FULL}' THEN destination
                      WHEN '{INCREMENTAL}' THEN destination || '{LANDING_SUFFIX}' END AS write_table""",
        f"{reject_reason_sql} AS refusal",
    )


def acquire_locks(
    control: DataFrame,
    now: datetime,
    scope: Column | None = None,
    take_over: bool = False,
) -> DataFrame:
    """Lock the idle active rows in ``scope`` and flag them as ``acquired``. ``take_over`` includes locked rows."""
    state_sql = "true" if take_over else "last_sync_end IS NOT NULL"
    assignments = {"last_sync_start": time_literal(now), "last_sync_end": lit(None)}
    return _update(control, "acquired", _is_runnable(state_sql, scope), assignments)


def advance(
    control: DataFrame, lsn: Column, now: datetime, scope: Column | None = None
) -> DataFrame:
    """Advance the locked active rows in ``scope`` to ``lsn`` without unlocking, and flag them as ``advanced``."""
    assignments = {"last_lsn_synced": lsn, "last_sync_start": time_literal(now)}
    return _update(
        control, "advanced", _is_runnable("last_sync_end IS NULL", scope), assignments
    )


def release(
    control: DataFrame, lsn: Column, now: datetime, scope: Column | None = None
) -> DataFrame:
    """Unlock the locked active rows in ``scope``, record ``lsn`` as synced and flag them as ``released``."""
    assignments = {"last_lsn_synced": lsn, "last_sync_end": time_literal(now)}
    return _update(
        control, "released", _is_runnable("last_sync_end IS NULL", scope), assignments
    )


def reset_lsn(control: DataFrame, scope: Column) -> DataFrame:
    """Clear the synced LSN of the rows in ``scope`` to force a full load, and flag them as ``forgotten``."""
    return _update(control, "forgotten", scope, {"last_lsn_synced": lit(None)})


def switch(control: DataFrame, scope: Column, on: bool) -> DataFrame:
    """Activate or deactivate the rows in ``scope`` and flag them as ``switched``. Their LSN is preserved."""
    return _update(control, "switched", scope, {"active": lit(int(on))})


def reset_stale_locks(
    control: DataFrame, now: datetime, timeout: timedelta
) -> DataFrame:
    """Release locks older than ``timeout`` and flag those rows as ``stale``.

    The synced LSN is preserved, so the next run retries the failed range.
    """
    is_stale = expr("active = 1 AND last_sync_end IS NULL") & (
        col("last_sync_start") < time_literal(now - timeout)
    )
    released_df = _update(
        control, "stale", is_stale, {"last_sync_end": time_literal(now)}
    )
    held_seconds = seconds_between(col("last_sync_start"), time_literal(now))
    return released_df.withColumn("held_seconds", when(col("stale"), held_seconds))


def build_missing_control_rows(
    tables: DataFrame, control: DataFrame, database: str, project: str, dataset: str
) -> DataFrame:
    """Build an initial control row for each CDC-tracked table that is not yet registered."""
    registered_df = (
        control.where(col("database_name") == database).select("table_name").distinct()
    )
    tracked_df = tables.where("is_tracked_by_cdc").select("table_name").distinct()
    key_exprs = {
        "database_name": lit(database),
        "destination": concat(lit(f"{project}.{dataset}."), "table_name"),
    }
    return build_initial_control_rows(
        tracked_df.join(registered_df, "table_name", "left_anti").withColumns(key_exprs)
    )


def build_initial_control_rows(replications: DataFrame) -> DataFrame:
    """Build an active control row for each replication, with a null LSN and null sync timestamps."""
    values = {"active": lit(1), **{name: col(name) for name in REPLICATION_KEY}}
    return replications.select(
        *(
            values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in CONTROL_SCHEMA
        )
    )


def conform_to_control_schema(external_df: DataFrame) -> DataFrame:
    """Select and cast external control rows to the control table schema. LSNs may be hex strings."""
    df = external_df.select(*(col(name).alias(name) for name in CONTROL_SCHEMA.names))
    if isinstance(df.schema["last_lsn_synced"].dataType, StringType):
        df = df.withColumn("last_lsn_synced", hex_to_lsn(col("last_lsn_synced")))
    return df.select(
        *(col(field.name).cast(field.dataType) for field in CONTROL_SCHEMA)
    )


def find_unregistered_replications(
    candidates: DataFrame, control: DataFrame
) -> DataFrame:
    """Return the ``candidates`` whose replication key has no match in ``control``."""
    join_conditions = [
        candidates[name].eqNullSafe(control[name]) for name in REPLICATION_KEY
    ]
    return candidates.join(control, join_conditions, "left_anti")


def _is_runnable(state_sql: str, scope: Column | None) -> Column:
    condition = expr(f"active = 1 AND destination IS NOT NULL AND {state_sql}")
    return condition if scope is None else condition & scope


def _update(
    control: DataFrame, flag_col: str, condition: Column, assignments: dict[str, Column]
) -> DataFrame:
    """Apply ``assignments`` like a SQL ``UPDATE``, marking the matched rows in ``flag_col``."""
    is_match = col(flag_col)
    flagged_df = control.withColumn(flag_col, coalesce(condition, lit(False)))
    return flagged_df.withColumns(
        {
            name: when(is_match, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )
