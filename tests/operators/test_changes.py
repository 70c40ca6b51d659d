from datetime import date, timedelta

import pytest

from tests.support.rows import (
    assert_rows_equal,
    make_commits_df,
    hour,
    make_log_df,
    lsn,
)
from wakeline import TableSpec
from wakeline.layout import DELETE, INSERT, UPDATE
from wakeline.operators import changes
from wakeline.runtime import create_local_df

CHANGES = [
    (1, 9, INSERT, 1, "first"),
    (2, 1, UPDATE, 1, None),
    (2, 2, INSERT, 2, "short-lived"),
    (3, 1, DELETE, 2, "short-lived"),
    (3, 2, INSERT, 3, "rewritten"),
    (3, 2, DELETE, 3, "zzz"),
    (128, 1, DELETE, 4, "old"),
    (128, 1, DELETE, 4, "old"),
    (127, 1, UPDATE, 4, "old"),
]


@pytest.fixture
def log(spark):
    return make_log_df(spark, CHANGES)


def test_lsn_range_is_inclusive_and_empty_for_null_or_reversed_bounds(log):
    assert {
        row.start_lsn for row in changes.between(log, lsn(3), lsn(127)).collect()
    } == {lsn(3), lsn(127)}
    assert changes.between(log, None, lsn(127)).isEmpty()
    assert changes.between(log, lsn(3), lsn(2)).isEmpty()


def test_net_changes_keeps_entire_latest_row_per_key(log):
    assert_rows_equal(
        changes.net_changes(log, ["id"]).select("id", "operation", "name"),
        [
            (1, UPDATE, None),
            (2, DELETE, "short-lived"),
            (3, INSERT, "rewritten"),
            (4, DELETE, "old"),
        ],
    )


def test_partial_aggregation_gives_same_net_changes(spark, log):
    even_df, odd_df = (
        changes.net_changes(make_log_df(spark, CHANGES[start::2]), ["id"])
        for start in (0, 1)
    )
    assert_rows_equal(
        changes.net_changes(odd_df.union(even_df), ["id"]),
        changes.net_changes(log, ["id"]),
    )


def test_insert_then_delete_has_no_net_effect(log):
    assert_rows_equal(
        changes.net_effects(log, ["id"]).select("id", "effect"),
        [(1, "insert"), (2, "none"), (3, "update"), (4, "delete")],
    )


def test_landing_rows_are_pending_and_missing_commit_times_stay_null(spark):
    log_df = make_log_df(
        spark,
        [
            (1, 1, INSERT, 1, "dated"),
            (2, 1, DELETE, 2, "no record"),
            (3, 1, UPDATE, 3, "no time"),
        ],
    )
    commits_df = make_commits_df(
        spark, {1: hour(1) + timedelta(microseconds=999), 3: None, 4: hour(4)}
    )
    spec = TableSpec("shop", "items", {"id": "INT64", "name": "STRING"}, ("id",))
    assert_rows_equal(
        changes.to_landing_rows(changes.with_commit_time(log_df, commits_df), spec),
        [
            (INSERT, 1, "dated", hour(1), None),
            (DELETE, 2, "no record", None, None),
            (UPDATE, 3, "no time", None, None),
        ],
    )


def test_lsn_lookups_follow_log_order_when_clock_moves_backwards(spark):
    commits_df = make_commits_df(
        spark, {1: hour(1), 2: hour(25), 3: hour(23), 4: hour(49), 5: None}
    )
    assert changes.high_water_mark(commits_df) == lsn(5)
    assert changes.get_lsn_as_of(commits_df, hour(23)) == lsn(3)
    assert changes.get_lsn_as_of(commits_df, hour(0)) is None
    assert list(changes.get_daily_end_lsns(commits_df, after=lsn(1)).items()) == [
        (date(2025, 3, 3), lsn(3)),
        (date(2025, 3, 4), lsn(3)),
        (date(2025, 3, 5), lsn(4)),
    ]


def test_deduplicate_rows_preserves_negative_zero(spark):
    df = create_local_df(
        spark,
        [(1, -0.0, -0.0)] * 2 + [(1, 0.5, -0.0)],
        "`row.id` int, wide double, `narrow.one` float",
    )
    row_strings = [str(tuple(row)) for row in changes.deduplicate_rows(df).collect()]
    assert sorted(row_strings) == ["(1, -0.0, -0.0)", "(1, 0.5, -0.0)"]
