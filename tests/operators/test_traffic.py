from datetime import timedelta

import pytest

from tests.support.rows import (
    LANDING_SCHEMA,
    assert_rows_equal,
    make_commits_df,
    hour,
    make_log_df,
    lsn,
)
from wakeline.layout import UPDATE
from wakeline.operators import traffic
from wakeline.runtime import create_local_df


@pytest.mark.usefixtures("at_either_scale")
def test_bulk_transaction_is_not_split_and_replaces_multiple_batches(spark):
    txn_sizes = {commit_no: 60 if commit_no == 21 else 1 for commit_no in range(1, 42)}
    log_df = make_log_df(
        spark,
        [
            (commit_no, key, UPDATE, key, "")
            for commit_no, size in txn_sizes.items()
            for key in range(size)
        ]
        * 2,
    )
    assert_rows_equal(
        traffic.backlog_batches(log_df, ["id"], batches=5),
        [
            (1, lsn(1), lsn(20), 20, 20, 1),
            (2, lsn(21), lsn(21), 1, 60, 60),
            (5, lsn(22), lsn(41), 20, 20, 1),
        ],
    )


def test_longer_sync_interval_lands_fewer_rows_for_hot_key(spark):
    hours = [0, 0, 5, 6, 23, 24]
    log_df = make_log_df(
        spark,
        [(commit_no, 0, UPDATE, 1, "") for commit_no in range(7)]
        + [(0, 1, UPDATE, 2, "")],
    )
    comparison_df = traffic.compare_sync_intervals(
        log_df,
        make_commits_df(spark, dict(enumerate(map(hour, hours)))),
        ["id"],
        [1, 6, 24],
    )
    assert_rows_equal(
        comparison_df, [(1, 5, 7, 6, 2), (6, 4, 7, 5, 2), (24, 2, 7, 3, 2)]
    )


def test_sync_interval_must_divide_day_evenly(spark):
    with pytest.raises(ValueError, match="divide a day"):
        traffic.compare_sync_intervals(
            make_log_df(spark, []), make_commits_df(spark, {}), ["id"], [5]
        )


def test_merge_latency_uses_lower_median_and_is_null_without_timestamps(spark):
    latencies = [-70_000, -1, 5, 5, 70_000, 200_000, 200_000, 900_000]
    timestamped_rows = [
        (UPDATE, 1, "", hour(9) - timedelta(seconds=latency), hour(9))
        for latency in latencies
    ]
    landing_df = create_local_df(
        spark,
        [
            *timestamped_rows,
            (UPDATE, 2, "", None, hour(57)),
            (UPDATE, 3, "", hour(1), None),
        ],
        LANDING_SCHEMA,
    )
    assert_rows_equal(
        traffic.summarize_merge_latency(landing_df, ["id"]),
        [
            (hour(9), 8, 1, 0, 5, 900_000, None),
            (hour(57), 1, 1, 0, None, None, 48 * 3600),
        ],
    )
