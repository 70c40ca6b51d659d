import time
from dataclasses import replace

import pytest

from tests.support.rows import (
    LOG,
    assert_rows_equal,
    make_commits_df,
    hour,
    make_log_df,
    lsn,
)
from wakeline.layout import CONTROL_SCHEMA, UPDATE
from wakeline.runtime import create_local_df
from wakeline.streaming.alerts import LATE, SILENT, STALLED, FeedMonitor


@pytest.fixture
def monitor(spark, warehouse):
    """Return a monitor where transaction ``n`` commits in hour ``n`` and all destinations last ran in hour 0."""
    commits_df = make_commits_df(spark, {txn: hour(txn) for txn in range(20)})
    destinations = [
        (lsn(0), "behind", 1),
        (lsn(19), "up to date", 1),
        (lsn(0), "switched off", 0),
    ]
    control_df = create_local_df(
        spark,
        [("shop", "items", *row, hour(0), hour(0)) for row in destinations],
        CONTROL_SCHEMA,
    )
    return FeedMonitor(
        "shop",
        "items",
        lambda: commits_df,
        lambda: control_df,
        warehouse.table("alerts"),
    )


def make_ordered_changes(spark, hours):
    """Build changes in the given order, in one partition because files written in parallel arrive in any order."""
    return make_log_df(spark, [(txn, 0, UPDATE, 1, "") for txn in hours]).coalesce(1)


def read_alerts(monitor):
    return monitor.alerts.read().select("alert", "subject", "since", "seconds")


def test_each_alert_is_emitted_once_in_the_triggering_batch(spark, feeds, monitor):
    job = monitor.watch(feeds.stream("log", LOG))
    feeds.run(job, log=make_ordered_changes(spark, [5, 6, 7, 8]))
    assert_rows_equal(read_alerts(monitor), [])

    feeds.run(job, log=make_ordered_changes(spark, [2, 7, 13]))
    expected = [
        (LATE, "items", hour(2), 6 * 3600),
        (SILENT, "items", hour(2), 3 * 3600),
        (SILENT, "items", hour(8), 5 * 3600),
        (STALLED, "behind", hour(0), 13 * 3600),
    ]
    assert_rows_equal(read_alerts(monitor), expected)

    feeds.repeat_last_batch(job)
    feeds.run(job, log=make_ordered_changes(spark, [14]))
    assert_rows_equal(read_alerts(monitor), expected)


def test_monitor_with_clock_detects_silent_feed_without_new_data(
    spark, feeds, monitor, tmp_path
):
    clock_times = [hour(1)]
    job = replace(monitor, clock=lambda: clock_times[-1]).watch(
        feeds.stream("log", LOG)
    )
    make_ordered_changes(spark, [1]).write.mode("append").parquet(str(tmp_path / "log"))
    query = job.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    try:
        wait_until(lambda: query.lastProgress)
        assert read_alerts(monitor).isEmpty()
        clock_times.append(hour(3))
        wait_until(lambda: not read_alerts(monitor).isEmpty())
    finally:
        query.stop()
    assert_rows_equal(read_alerts(monitor), [(SILENT, "items", hour(1), 2 * 3600)])


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)
