"""Exact change traffic metrics: transactions, backlogs, sync intervals and merge latency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from wakeline.functions.lsn import lsn_literal
from wakeline.functions.names import quote_all
from wakeline.functions.times import millis_between, seconds_between
from wakeline.layout import CHANGED_AT, DELETE, LOG_ORDER, MERGED_AT, OPERATION
from wakeline.operators.changes import with_known_commit_time, deduplicate_changes
from wakeline.operators.joins import join_aggregate
from wakeline.operators.landing import filter_merged
from wakeline.operators.sequence import ScanSpec, scan_all, scan_ranges
from wakeline.runtime import create_local_df, union_all

# Latencies are whole seconds, so each bucket holds at most 2 ** 16 distinct values.
_LATENCY_BUCKET_BITS = 16

_RANGES_SCHEMA = (
    "batch_no int, from_lsn binary, to_lsn binary, transactions bigint, changes bigint"
)


def transaction_summary(
    logs: Mapping[str, DataFrame], commits_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each transaction's size and duration, with a change count column named after each entry in ``logs``."""
    key_cols = quote_all(keys)
    tagged_logs = (
        log_df.select(lit(index).alias("_log"), *LOG_ORDER, *key_cols)
        for index, log_df in enumerate(logs.values())
    )
    changes_df = deduplicate_changes(union_all(tagged_logs))
    per_key_df = changes_df.groupBy("start_lsn", *key_cols).agg(
        *(
            expr(f"count_if(_log = {index})").alias(name)
            for index, name in enumerate(logs)
        ),
        expr(f"count_if(operation = {DELETE}) AS deletes"),
    )
    totals_df = per_key_df.groupBy("start_lsn").agg(
        *(F.sum(name).alias(name) for name in (*logs, "deletes")),
        count("*").alias("ids"),
    )
    duration = millis_between(col("tran_begin_time"), col("tran_end_time"))
    timings_df = commits_df.select(
        "start_lsn",
        col("tran_end_time").alias("committed_at"),
        duration.alias("duration_ms"),
    )
    return totals_df.join(timings_df, "start_lsn", "left")


def split_backlog(backlog_df: DataFrame, batches: int) -> list[Row]:
    """Split a log at transaction boundaries into at most ``batches`` LSN ranges with similar change counts.

    The ranges are returned in order, each with its ``batch_no``, ``from_lsn``, ``to_lsn`` and its
    ``transactions`` and ``changes`` counts.
    """
    transaction_sizes_df = (
        deduplicate_changes(backlog_df.select(*LOG_ORDER))
        .groupBy("start_lsn")
        .agg(count("*").alias("changes"))
    )
    observation = Observation()
    observed_df = transaction_sizes_df.observe(
        observation, F.sum("changes").alias("changes")
    )
    cumulative_df = scan_all(
        observed_df, ScanSpec(["start_lsn"], running={"so_far": col("changes")})
    )
    total_changes = observation.get["changes"]
    if not total_changes:
        return []
    ranges_df = cumulative_df.groupBy(
        expr(f"int(1 + {batches} * (so_far - changes) div {total_changes}) AS batch_no")
    ).agg(
        F.min("start_lsn").alias("from_lsn"),
        F.max("start_lsn").alias("to_lsn"),
        count("*").alias("transactions"),
        F.sum("changes").alias("changes"),
    )
    return sorted(ranges_df.collect())


def backlog_batches(
    backlog_df: DataFrame, keys: Sequence[str], batches: int
) -> DataFrame:
    """Return the ``split_backlog`` ranges, with the number of distinct keys each would land as ``ids``."""
    ranges = split_backlog(backlog_df, batches)
    batch_cases = (
        when(col("start_lsn") <= lsn_literal(batch.to_lsn), batch.batch_no)
        for batch in ranges
    )
    batch_no = coalesce(*batch_cases, lit(batches))
    batch_keys_df = backlog_df.select(
        batch_no.alias("batch_no"), *quote_all(keys)
    ).distinct()
    key_counts_df = batch_keys_df.groupBy("batch_no").agg(count("*").alias("ids"))
    return create_local_df(backlog_df.sparkSession, ranges, _RANGES_SCHEMA).join(
        key_counts_df, "batch_no"
    )


def compare_sync_intervals(
    log_df: DataFrame,
    commits_df: DataFrame,
    keys: Sequence[str],
    intervals: Sequence[int],
) -> DataFrame:
    """Count the runs and landed rows for each sync interval. Intervals are in hours and must divide 24.

    Changes are aggregated per key and day into a bitmask of the hours in which the key changed. That one
    shuffle serves all intervals, since a run lands a key if the bit for any of its hours is set.
    """
    if any(hours < 1 or 24 % hours for hours in intervals):
        raise ValueError(f"intervals must divide a day, which {intervals} do not")
    changes_df = with_known_commit_time(
        deduplicate_changes(log_df.select(*LOG_ORDER, *quote_all(keys))),
        commits_df,
        log_df,
    )
    daily_keys_df = changes_df.groupBy(
        expr(f"date({CHANGED_AT}) AS _day"), *quote_all(keys)
    ).agg(
        expr(f"bit_or(shiftleft(1, hour({CHANGED_AT}))) AS _hours"),
        expr("count(*) AS _changes"),
    )
    daily_run_exprs = (
        _run_summary(start_hour, hours)
        for hours in intervals
        for start_hour in range(0, 24, hours)
    )
    runs_df = (
        daily_keys_df.groupBy("_day")
        .agg(array(*daily_run_exprs).alias("runs"))
        .select(inline("runs"))
    )
    all_intervals_df = runs_df.union(
        create_local_df(
            log_df.sparkSession, [(hours, 0, 0) for hours in intervals], runs_df.schema
        )
    )
    return all_intervals_df.groupBy("interval_hours").agg(
        count_if(col("landed") > 0).alias("runs"),
        F.sum("changes").alias("changes"),
        F.sum("landed").alias("landed"),
        F.max("landed").alias("largest_run"),
    )


def merge_latency_seconds() -> Column:
    """Return a landing row's commit-to-merge latency in whole seconds."""
    return seconds_between(col(CHANGED_AT), col(MERGED_AT))


def summarize_merge_latency(landing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each past merge's change counts, median and maximum latency, and time since the previous merge."""
    merged_df = filter_merged(landing_df).withColumns(
        {"merged_at": col(MERGED_AT), "_wait": merge_latency_seconds()}
    )
    merge_stats_df = merged_df.groupBy("merged_at").agg(
        count("*").alias("landed"),
        count_distinct(*quote_all(keys)).alias("ids"),
        count_if(col(OPERATION) == DELETE).alias("deletes"),
        F.max("_wait").alias("max_wait"),
    )
    with_previous_df = scan_all(
        merge_stats_df, ScanSpec(["merged_at"], previous={"_before": col("merged_at")})
    )
    gap_seconds = seconds_between(col("_before"), col("merged_at"))
    return with_previous_df.join(
        _median_latencies(merged_df), "merged_at", "left"
    ).select(
        "merged_at",
        "landed",
        "ids",
        "deletes",
        "median_wait",
        "max_wait",
        gap_seconds.alias("gap_seconds"),
    )


def _median_latencies(merged_df: DataFrame) -> DataFrame:
    """Compute the exact lower median latency per merge from a histogram instead of sorting the rows."""
    histogram_df = (
        merged_df.where("_wait IS NOT NULL")
        .groupBy("merged_at", "_wait")
        .agg(count("*").alias("times"))
    )
    scan = ScanSpec(["_wait"], running={"so_far": col("times")})
    cumulative_df = scan_ranges(
        histogram_df, ["merged_at"], scan, shiftright("_wait", _LATENCY_BUCKET_BITS)
    )
    totals_df = histogram_df.groupBy("merged_at").agg(F.sum("times").alias("total"))
    medians_df = join_aggregate(cumulative_df, totals_df, ["merged_at"]).where(
        "2 * so_far >= total AND 2 * (so_far - times) < total"
    )
    return medians_df.selectExpr("merged_at", "_wait AS median_wait")


def _run_summary(start_hour: int, interval_hours: int) -> Column:
    """Count the keys landed by the run covering these hours. A day's changes are all attributed to its first run."""
    hour_mask = (2**interval_hours - 1) << start_hour
    return struct(
        lit(interval_hours).alias("interval_hours"),
        count_if(col("_hours").bitwiseAND(hour_mask) != 0).alias("landed"),
        F.sum(col("_changes") if start_hour == 0 else lit(0)).alias("changes"),
    )
