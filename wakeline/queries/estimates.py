"""Approximate aggregations and forecasts that trade exactness for a single pass over the data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import rhythm, sketches
from wakeline.queries.works import LOGS, ROW_KEY_COLUMNS, QueryContext

LEARN_FROM = datetime(2025, 3, 3)
LEARN_UNTIL = datetime(2025, 3, 24)


def snapshot_split_points(
    spark: SparkSession, folder: str, ranges: int = 16
) -> DataFrame:
    """Estimate the ids that split ``source_rows`` into roughly equal ranges for a parallel full load."""
    return sketches.estimate_split_points(
        QueryContext(spark, folder).read("source_rows"), "id", ranges
    )


def changed_keys_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch of each day's changed ids, and use the sketches to estimate daily and weekly distinct counts."""
    ctx = QueryContext(spark, folder)
    daily_sketches = sketches.build_daily_key_sketches(
        ctx.read("change_log"), ctx.read("commit_times"), ROW_KEY_COLUMNS
    )
    stored_sketches = (
        ctx.warehouse.table("daily_key_summaries").overwrite(daily_sketches).rows.read()
    )
    return sketches.estimate_changed_keys(stored_sketches, days=7).toDF(
        "commit_date", "day_ids", "week_ids"
    )


def hot_keys_estimate(
    spark: SparkSession, folder: str, share: float = 0.002
) -> DataFrame:
    """Find ids that account for at least ``share`` of the change log, with their estimated row counts."""
    return sketches.find_frequent_keys(
        QueryContext(spark, folder).read("change_log"), "id", share
    )


def apply_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily p50, p95 and p99 commit-to-replica latency in seconds."""
    return sketches.estimate_latency_quantiles(
        QueryContext(spark, folder).read("landing_rows"), (50, 95, 99)
    )


def change_volume_forecast(
    spark: SparkSession,
    folder: str,
    learn_from: datetime = LEARN_FROM,
    learn_until: datetime = LEARN_UNTIL,
) -> DataFrame:
    """Return forecast and actual hourly commit counts for the week after ``learn_until``, to find off-peak hours."""
    commits = QueryContext(spark, folder).read("commit_times")
    return rhythm.forecast_commits(
        commits, learn_from, learn_until, learn_until + timedelta(weeks=1)
    )


def change_burst_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each log's hourly traffic against its baseline: normal, burst, mass delete, lull or stalled.

    Long outages, changes with no commit time and changes above the high-water mark are reported in separate rows.
    """
    ctx = QueryContext(spark, folder)
    return rhythm.detect_hourly_anomalies(
        {name: ctx.read(name) for name in LOGS.values()}, ctx.read("commit_times")
    )
