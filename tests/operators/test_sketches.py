"""Test sketches on synthetic data that exceeds their capacity and has known exact results."""

import pytest
from pyspark.sql.functions import lit, timestamp_add

from tests.support.rows import make_commits_df, hour, lsn
from wakeline.functions.times import time_literal
from wakeline.operators import sketches


def test_split_points_are_existing_keys_at_evenly_spaced_ranks_despite_key_gap(spark):
    row_count, gap = 320_000, 2**60
    df = spark.range(row_count).selectExpr(f"3 * id + if(id < 1000, 0, {gap}) AS key")
    points = sorted(sketches.estimate_split_points(df, "key", ranges=16).collect())
    assert [point.split_no for point in points] == list(range(1, 16))
    for split_no, key in points:
        rank, remainder = divmod(key - gap, 3)
        assert remainder == 0
        assert rank == pytest.approx(split_no * row_count / 16, abs=0.002 * row_count)


@pytest.mark.parametrize(
    "place",
    ["id", "299999 - id", "id * 7919 % 300000"],
    ids=["first", "last", "scattered"],
)
def test_finds_frequent_keys_regardless_of_row_order(spark, place):
    expected_counts = {-1: 100_000, -2: 600}
    key_expr = "CASE WHEN place < 600 THEN -2 WHEN place < 899 THEN -3 WHEN place < 100899 THEN -1 ELSE place END"
    df = (
        spark.range(300_000, numPartitions=5)
        .selectExpr(f"{place} AS place")
        .selectExpr(f"{key_expr} AS key")
    )
    frequent_keys = sketches.find_frequent_keys(df, "key", share=0.002).collect()
    assert {row.key: row.changes for row in frequent_keys} == pytest.approx(
        expected_counts, abs=120
    )
    assert {row.total_rows for row in frequent_keys} == {300_000}


def test_key_changed_on_multiple_days_counts_once_per_period(spark):
    days = [0, 1, 2, 9]
    log_df = spark.range(200_000).selectExpr(
        "id % 4 AS number", "id div 4 + id % 4 * 25000 AS id"
    )
    commits_df = make_commits_df(
        spark, {commit_no: hour(24 * day) for commit_no, day in enumerate(days)}
    )
    changes_df = log_df.selectExpr(
        "unhex(lpad(hex(number), 20, '0')) AS start_lsn", "id"
    )
    estimates = sorted(
        sketches.estimate_changed_keys(
            sketches.build_daily_key_sketches(changes_df, commits_df, ["id"]), days=7
        ).collect()
    )
    assert [row.commit_date for row in estimates] == [
        hour(24 * day).date() for day in days
    ]
    assert [row.day_keys for row in estimates] == pytest.approx([50_000] * 4, rel=0.02)
    assert [row.period_keys for row in estimates] == pytest.approx(
        [50_000, 75_000, 100_000, 50_000], rel=0.02
    )


def test_changed_key_estimate_ignores_duplicates_and_row_order(spark):
    def estimate(keys_df):
        changes_df = keys_df.withColumn("start_lsn", lit(lsn(1))).coalesce(1)
        sketches_df = sketches.build_daily_key_sketches(
            changes_df, make_commits_df(spark, {1: hour(1)}), ["id"]
        )
        return sketches.estimate_changed_keys(sketches_df, days=7).collect()

    assert estimate(spark.range(50_000)) == estimate(
        spark.range(49_999, -1, -1).union(spark.range(100))
    )


def test_latency_quantiles_include_negative_latencies(spark):
    landing_df = spark.range(-10_000, 190_000).select(
        time_literal(hour(0)).alias("change_datetime"),
        timestamp_add("SECOND", "id", time_literal(hour(0))).alias("normalized_time"),
    )
    daily_stats = sketches.estimate_latency_quantiles(landing_df, [50, 99]).first()
    assert daily_stats.changes == 200_000
    assert (daily_stats.p50, daily_stats.p99) == pytest.approx(
        (90_000, 188_000), abs=100
    )
