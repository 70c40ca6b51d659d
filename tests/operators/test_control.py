from datetime import timedelta

import pytest

from tests.support.rows import assert_rows_equal, make_commits_df, hour, lsn
from wakeline.functions.lsn import lsn_literal
from wakeline.layout import CONTROL_SCHEMA
from wakeline.operators import control, health
from wakeline.runtime import create_local_df

# Control row states as (last_lsn_synced, active, last_sync_start, last_sync_end).
NEVER_RUN = (None, 1, None, None)
IDLE_UNLOADED = (None, 1, hour(1), hour(2))
IDLE = (lsn(5), 1, hour(1), hour(2))
LOCKED = (lsn(7), 1, hour(1), None)
INACTIVE = (lsn(3), 0, hour(1), None)


def make_control_df(spark, states, destination="dw.main.items"):
    return create_local_df(
        spark,
        [("shop", "items", last_lsn, destination, *rest) for last_lsn, *rest in states],
        CONTROL_SCHEMA,
    )


def select_sync_state(control_df):
    return control_df.select(
        "last_lsn_synced", "active", "last_sync_start", "last_sync_end"
    )


@pytest.mark.parametrize(
    ("states", "mode", "from_lsn", "refusal"),
    [
        ([NEVER_RUN], "FULL", None, None),
        ([IDLE_UNLOADED, INACTIVE], "FULL", None, None),
        ([IDLE], "INCREMENTAL", lsn(5), None),
        ([IDLE, LOCKED], "INCREMENTAL", lsn(5), None),
        ([LOCKED], "REJECT", None, "locked"),
        ([INACTIVE], "REJECT", None, "inactive"),
        ([(lsn(5), 2, hour(1), hour(2))], "REJECT", None, "inactive"),
        ([IDLE, IDLE], "REJECT", None, "ambiguous"),
        ([NEVER_RUN, NEVER_RUN], "REJECT", None, "ambiguous"),
        ([IDLE_UNLOADED, LOCKED], "REJECT", None, "ambiguous"),
    ],
)
def test_plans_next_run_from_control_rows(spark, states, mode, from_lsn, refusal):
    plans_df = control.plan_runs(make_control_df(spark, states))
    assert_rows_equal(
        plans_df.select("mode", "from_lsn", "refusal"), [(mode, from_lsn, refusal)]
    )


def test_replication_without_destination_is_rejected_and_not_locked(spark):
    control_df = make_control_df(spark, [IDLE], destination=None)
    assert control.plan_runs(control_df).first().refusal == "no_destination"
    assert_rows_equal(
        select_sync_state(control.acquire_locks(control_df, hour(9))), [IDLE]
    )


def test_acquires_locks_on_idle_rows_only_once(spark):
    locked_df = control.acquire_locks(
        make_control_df(spark, [IDLE, LOCKED, INACTIVE]), hour(9)
    )
    assert_rows_equal(
        select_sync_state(locked_df), [(lsn(5), 1, hour(9), None), LOCKED, INACTIVE]
    )
    assert control.acquire_locks(locked_df, hour(10)).where("acquired").isEmpty()


def test_release_stores_lsn_in_locked_rows_only_once(spark):
    released_df = control.release(
        make_control_df(spark, [IDLE, LOCKED, INACTIVE]), lsn_literal(lsn(8)), hour(9)
    )
    assert_rows_equal(
        select_sync_state(released_df), [IDLE, (lsn(8), 1, hour(1), hour(9)), INACTIVE]
    )
    assert (
        control.release(released_df, lsn_literal(lsn(9)), hour(10))
        .where("released")
        .isEmpty()
    )


def test_resets_stale_lock_only_after_timeout_and_preserves_lsn(spark):
    control_df = make_control_df(spark, [LOCKED, NEVER_RUN, INACTIVE])
    assert (
        control.reset_stale_locks(control_df, hour(7), timedelta(hours=6))
        .where("stale")
        .isEmpty()
    )
    reset_df = control.reset_stale_locks(control_df, hour(8), timedelta(hours=6))
    assert_rows_equal(
        select_sync_state(reset_df),
        [(lsn(7), 1, hour(1), hour(8)), NEVER_RUN, INACTIVE],
    )


@pytest.mark.usefixtures("at_either_scale")
def test_lag_uses_last_timestamped_commit_at_or_before_synced_lsn(spark):
    commits_df = make_commits_df(
        spark,
        {
            txn_id: None if txn_id == 30 else hour(txn_id)
            for txn_id in range(10, 101, 2)
        },
    )
    lsn_by_status = {
        "never": None,
        "expired": lsn(9),
        "behind": lsn(31),
        "current": lsn(100),
        "ahead": lsn(101),
    }
    rows = [
        ("shop", "items", last_lsn, status, 1, None, None)
        for status, last_lsn in lsn_by_status.items()
    ]
    lag_df = health.replication_lag(
        create_local_df(spark, rows, CONTROL_SCHEMA), commits_df
    )
    assert_rows_equal(
        lag_df.where("destination = status").select(
            "status", "commits_behind", "synced_until", "lag_seconds"
        ),
        [
            ("never", None, None, None),
            ("expired", 46, None, None),
            ("behind", 35, hour(28), 72 * 3600),
            ("current", 0, hour(100), 0),
            ("ahead", 0, hour(100), 0),
        ],
    )
