"""Replicate every active table of a database in one job."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, expr, isnull, lit, size, when

from wakeline.layout import REPLICATION_KEY
from wakeline.operators.catalog import table_spec_from_layout
from wakeline.operators.control import INCREMENTAL, REJECT, filter_active, plan_runs
from wakeline.operators.joins import join_aggregate
from wakeline.plans.sync import Replicator, RunReport
from wakeline.runtime import iter_row_batches, create_local_df, materialize, union_all
from wakeline.sources.source import SourceDatabase
from wakeline.spec import UnsupportedTable
from wakeline.tables.control import Replication

SYNCED = "synced"
SKIPPED = "skipped"
FAILED = "failed"

_OUTCOME_SCHEMA = """database_name string, table_name string, destination string, mode string, key_columns string,
                     column_count int, status string, reason string, rows_read bigint, synced_lsn binary"""


def plan_fleet(control_df: DataFrame, database: SourceDatabase) -> DataFrame:
    """Return each active replication with its mode, columns and key, or the ``reason`` it cannot run.

    The whole control table is evaluated with joins, so skipped replications trigger no Spark jobs of their own.
    """
    plans_df = plan_runs(filter_active(control_df))
    writer_counts_df = plans_df.groupBy("destination").agg(count("*").alias("writers"))
    layouts_df = (
        database.catalog()
        .table_layouts()
        .withColumn("database_name", lit(database.name))
    )
    enriched_df = join_aggregate(
        join_aggregate(plans_df, writer_counts_df, ["destination"], "left"),
        layouts_df,
        ["database_name", "table_name"],
        "left",
    )
    is_incremental = col("mode") == INCREMENTAL
    skip_reason = (
        when(col("mode") == REJECT, col("refusal"))
        .when(col("database_name") != database.name, "other_database")
        .when(isnull("object_id"), "unknown_table")
        .when(col("ambiguous"), "ambiguous_table")
        .when(col("writers") > 1, "shared_destination")
        .when(isnull("columns"), "no_columns")
        .when(expr("exists(columns, column -> column.kind IS NULL)"), "unmapped_type")
        .when(is_incremental & ~col("is_tracked_by_cdc"), "not_captured")
        .when(is_incremental & (size("keys") == 0), "no_key")
        .when(~database.has_rows(col("table_name")), "no_source_rows")
    )
    return enriched_df.select(
        *REPLICATION_KEY,
        "mode",
        "schema_name",
        "columns",
        "keys",
        skip_reason.alias("reason"),
    )


def sync_fleet(replicator: Replicator, database: SourceDatabase) -> DataFrame:
    """Run all eligible replications and return one ``status`` row per active replication.

    Replications run in batches of bounded size, concurrently within each batch. A failed replication
    keeps its lock and does not stop the others.
    """
    plans_df = materialize(
        plan_fleet(replicator.control.read(), database), "fleet-plan"
    )
    skipped_df = plans_df.where("reason IS NOT NULL").selectExpr(
        *REPLICATION_KEY,
        "mode",
        "array_join(keys, ', ') AS key_columns",
        "array_size(columns) AS column_count",
        f"'{SKIPPED}' AS status",
        "reason",
        "0L AS rows_read",
        "CAST(NULL AS BINARY) AS synced_lsn",
    )
    outcome_dfs = [
        _run_wave(replicator, plan_batch, database)
        for plan_batch in iter_row_batches(plans_df.where("reason IS NULL"))
    ]
    return union_all([skipped_df, *outcome_dfs])


def _run_wave(
    replicator: Replicator, plan_batch: list[Row], database: SourceDatabase
) -> DataFrame:
    plans = {
        Replication(*(plan[name] for name in REPLICATION_KEY)): plan
        for plan in plan_batch
    }
    sources, reports = {}, []
    for replication, plan in plans.items():
        try:
            sources[replication] = database.open(
                table_spec_from_layout(database.name, plan), plan.schema_name
            )
        except UnsupportedTable as error:
            reports.append(RunReport(replication, REJECT, refusal=str(error)))
        except PySparkException as error:
            reports.append(RunReport(replication, plan.mode, error=error))
    reports += replicator.run(sources)
    outcomes = (
        _to_outcome_row(plans[report.replication], report) for report in reports
    )
    return create_local_df(replicator.warehouse.spark, outcomes, _OUTCOME_SCHEMA)


def _to_outcome_row(plan: Row, report: RunReport) -> tuple:
    status = FAILED if report.error else SKIPPED if report.refusal else SYNCED
    reason = str(report.error) if report.error else report.refusal
    layout = ", ".join(plan["keys"]), len(plan.columns)
    return (
        *report.replication,
        report.mode,
        *layout,
        status,
        reason,
        report.rows_read,
        report.synced_lsn,
    )
