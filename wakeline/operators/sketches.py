"""Approximate statistics from small, mergeable sketches, so raw keys and values are never shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_union,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from wakeline.functions.names import quote, quote_all
from wakeline.layout import CHANGED_AT
from wakeline.operators.changes import with_known_commit_time
from wakeline.operators.landing import filter_merged
from wakeline.operators.traffic import merge_latency_seconds

# A HyperLogLog (HLL) sketch with 2 ** 15 registers takes 16 kB and has a standard error of 0.6%.
DISTINCT_COUNT_BITS = 15

# A KLL quantile sketch of this size has a rank error below 0.1%.
QUANTILE_SIZE = 4096

# Table-wide sketches are first merged in this many tasks, so the final task does not merge them all.
_NUM_COMBINERS = 256


def estimate_split_points(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Estimate the values of an integer ``key`` that split ``df`` into ``ranges`` ranges of roughly equal size.

    The sketch stores 64-bit integers, so every split point is an existing key, even for very large values.
    """
    if ranges < 2:
        raise ValueError("at least two ranges are needed")
    partial_sketches_df = _group_by_combiner(df).agg(
        expr(f"kll_sketch_agg_bigint({quote(key)}, {QUANTILE_SIZE}) AS summary")
    )
    merged_sketch_df = partial_sketches_df.selectExpr(
        f"kll_merge_agg_bigint(summary, {QUANTILE_SIZE}) AS summary"
    )
    fractions_sql = ", ".join(f"{index / ranges}D" for index in range(1, ranges))
    split_points_df = merged_sketch_df.where(
        "kll_sketch_get_n_bigint(summary) > 0"
    ).selectExpr(
        f"posexplode(kll_sketch_get_quantile_bigint(summary, array({fractions_sql}))) AS (place, upper_id)"
    )
    return split_points_df.selectExpr("place + 1 AS split_no", "upper_id")


def find_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find heavy hitters: every ``key`` value with at least ``share`` of the rows, and none below ``share / 2``.

    Each task tracks a bounded number of keys. The count error is below ``share / 5`` of the rows
    regardless of row order, so the threshold is set at ``0.75 * share``.
    """
    top_k = int(2 / share) + 1
    max_items_tracked = int(20 / share) + 1
    partial_sketches_df = _group_by_combiner(df).agg(
        expr(f"approx_top_k_accumulate({quote(key)}, {max_items_tracked}) AS summary"),
        expr("count(*) AS rows"),
    )
    # Without a grouping key, a task with no input would emit an untyped sketch, which Spark cannot serialize.
    merged_sketch_df = partial_sketches_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        expr("sum(rows) AS total_rows"),
    )
    counts_df = merged_sketch_df.selectExpr(
        f"inline(approx_top_k_estimate(summary, {top_k}))", "total_rows"
    )
    frequent_df = counts_df.where(col("count") >= 0.75 * share * col("total_rows"))
    return frequent_df.selectExpr(
        f"item AS {quote(key)}", "count AS changes", "total_rows"
    )


def build_daily_key_sketches(
    log_df: DataFrame, commits_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build an HLL sketch of the keys changed on each ``commit_date``, in the ``summary`` column."""
    changes_df = with_known_commit_time(
        log_df.select("start_lsn", xxhash64(*quote_all(keys)).alias("key")), commits_df
    )
    sketch = hll_sketch_agg("key", DISTINCT_COUNT_BITS)
    # Union the sketch with itself: a raw sketch's estimate depends on insertion order, but a union's does not.
    deterministic_sketch = hll_union(sketch, sketch)
    return changes_df.groupBy(expr(f"date({CHANGED_AT}) AS commit_date")).agg(
        deterministic_sketch.alias("summary")
    )


def estimate_changed_keys(sketches_df: DataFrame, days: int) -> DataFrame:
    """Estimate the distinct key count for each date and for the trailing ``days``-day window ending on it."""
    exploded_df = sketches_df.selectExpr(
        "commit_date AS day", "summary", f"explode(sequence(0, {days - 1})) AS age"
    )
    rolling_df = exploded_df.groupBy(expr("date_add(day, age) AS commit_date")).agg(
        expr("max(if(age = 0, hll_sketch_estimate(summary), NULL)) AS day_keys"),
        expr("hll_sketch_estimate(hll_union_agg(summary)) AS period_keys"),
    )
    return rolling_df.where("day_keys IS NOT NULL").withColumn(
        "period_keys", greatest("day_keys", "period_keys")
    )


def estimate_latency_quantiles(
    landing_df: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate commit-to-merge latency percentiles in seconds per commit date, with rank error 1 / ``accuracy``."""
    merged_df = filter_merged(landing_df).where(f"{CHANGED_AT} IS NOT NULL")
    daily_df = merged_df.groupBy(expr(f"date({CHANGED_AT}) AS commit_date")).agg(
        count("*").alias("changes"),
        percentile_approx(
            merge_latency_seconds(),
            [percentile / 100 for percentile in percentiles],
            accuracy,
        ).alias("waits"),
    )
    return daily_df.selectExpr(
        "commit_date",
        "changes",
        *(
            f"waits[{index}] AS p{percentile}"
            for index, percentile in enumerate(percentiles)
        ),
    )


def _group_by_combiner(df: DataFrame) -> GroupedData:
    return df.withColumn("_combiner", spark_partition_id() % _NUM_COMBINERS).groupBy(
        "_combiner"
    )
