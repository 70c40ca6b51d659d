"""Replication health checks: configuration conflicts and replication lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from wakeline.functions.lsn import lsn_literal
from wakeline.functions.times import seconds_between, time_literal
from wakeline.layout import LANDING_SUFFIX, REPLICATION_KEY
from wakeline.operators.control import filter_active
from wakeline.operators.joins import join_aggregate
from wakeline.operators.problems import explode_problems
from wakeline.operators.sequence import ScanSpec, scan_all


def find_replication_conflicts(
    control: DataFrame, tables: DataFrame, database: str
) -> DataFrame:
    """Return one row per active replication and reason it cannot run or would overwrite another.

    ``tables`` is the catalog of ``database``; replications of other databases skip the catalog check.
    """
    replications = (
        filter_active(control).groupBy(*REPLICATION_KEY).agg(count("*").alias("copies"))
    )
    with_destination_df = replications.where("destination IS NOT NULL")
    targets_df = with_destination_df.selectExpr("destination", "1 AS as_replica").union(
        with_destination_df.selectExpr(f"destination || '{LANDING_SUFFIX}'", "0")
    )
    usage_df = targets_df.groupBy("destination").agg(
        expr("sum(as_replica) AS replicas"),
        expr("count_if(as_replica = 0) AS landing_tables"),
    )
    catalog_df = tables.select("table_name", lit(True).alias("known")).distinct()
    joined_df = join_aggregate(
        join_aggregate(replications, usage_df, ["destination"], "left"),
        catalog_df,
        ["table_name"],
        "left",
    )
    checks = {
        "duplicate": expr("copies > 1"),
        "no_destination": isnull("destination"),
        "shared_destination": expr("replicas > 1"),
        "landing_clash": expr("landing_tables > 0"),
        "unknown_table": (col("database_name") == database) & isnull("known"),
    }
    return explode_problems(joined_df, REPLICATION_KEY, checks)


def replication_lag(control: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each active replication's lag relative to ``commits``, the commit records of its database.

    ``status`` is ``never`` (no initial load yet), ``expired`` (its LSN predates the retained log),
    ``ahead``, ``current`` or ``behind``.
    """
    synced_df = (
        filter_active(control)
        .groupBy("table_name", "destination")
        .agg(F.min("last_lsn_synced").alias("stored_lsn"))
    )
    commit_count, min_lsn, max_lsn, latest_commit_time = commits.agg(
        count("*"), F.min("start_lsn"), F.max("start_lsn"), F.max("tran_end_time")
    ).first()
    stored_lsn = col("stored_lsn")
    status = (
        when(stored_lsn.isNull(), "never")
        .when(stored_lsn < lsn_literal(min_lsn), "expired")
        .when(stored_lsn > lsn_literal(max_lsn), "ahead")
        .when(stored_lsn == lsn_literal(max_lsn), "current")
        .otherwise("behind")
    )
    return synced_df.join(
        _commit_progress_at_lsns(control, commits), "stored_lsn", "left"
    ).select(
        "table_name",
        "destination",
        "stored_lsn",
        status.alias("status"),
        (lit(commit_count) - col("commits_passed")).alias("commits_behind"),
        "synced_until",
        seconds_between(col("synced_until"), time_literal(latest_commit_time)).alias(
            "lag_seconds"
        ),
    )


def _commit_progress_at_lsns(control: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the cumulative commit count and last known commit time at each stored LSN.

    The LSNs are unioned with the commits and resolved in one ordered scan, which avoids comparing
    each replication with every commit.
    """
    stored_lsns_df = (
        filter_active(control)
        .selectExpr("last_lsn_synced AS lsn", "true AS is_position")
        .dropna()
        .distinct()
    )
    commit_lsns_df = commits.selectExpr(
        "start_lsn AS lsn", "false AS is_position", "tran_end_time"
    )
    scan = ScanSpec(
        ["lsn", "is_position"],
        previous={"synced_until": col("tran_end_time")},
        running={"commits_passed": expr("int(NOT is_position)")},
    )
    timeline_df = scan_all(
        commit_lsns_df.unionByName(stored_lsns_df, allowMissingColumns=True), scan
    )
    return timeline_df.where("is_position").selectExpr(
        "lsn AS stored_lsn", "commits_passed", "synced_until"
    )
