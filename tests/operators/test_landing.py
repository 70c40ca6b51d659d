import pytest

from tests.support.rows import LANDING_SCHEMA, assert_rows_equal, hour
from wakeline.layout import DELETE, INSERT, UPDATE
from wakeline.operators.landing import (
    find_suspect_keys,
    find_missing_landing_rows,
    audit_pending,
    stamp,
    select_changes_to_merge,
)
from wakeline.operators.merge import MergeRule
from wakeline.runtime import create_local_df


def pending_rows(spark, rows):
    return create_local_df(spark, [(*row, None) for row in rows], LANDING_SCHEMA)


def test_selects_latest_commit_and_breaks_ties_by_operation_then_value(spark):
    by_time = [
        (UPDATE, 1, "older", hour(1)),
        (DELETE, 1, "newer", hour(2)),
        (UPDATE, 1, "undated", None),
    ]
    by_operation = [(DELETE, 2, "z", hour(1)), (INSERT, 2, "a", hour(1))]
    by_value = [(UPDATE, 3, name, hour(1)) for name in (None, "", "Z", "a")]
    selected_df = select_changes_to_merge(
        pending_rows(spark, by_time + by_operation + by_value), ["id"]
    )
    assert_rows_equal(
        selected_df.select("id", "name"), [(1, "newer"), (2, "a"), (3, "a")]
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (MergeRule.REPLACE, [(1, "extracted"), (2, "extracted"), (3, "known")]),
        (MergeRule.LITERAL, [(1, "waiting"), (2, "extracted"), (3, "unknown")]),
    ],
)
def test_only_default_rule_prefers_log_order_over_commit_time(spark, rule, expected):
    pending = [(UPDATE, 1, "waiting", hour(2)), (UPDATE, 2, "waiting", hour(2))]
    pending += [(UPDATE, 3, "known", hour(1)), (None, 3, "unknown", hour(2))]
    extracted = [(UPDATE, 1, "extracted", None), (INSERT, 2, "extracted", hour(2))]
    selected_df = select_changes_to_merge(
        pending_rows(spark, pending), ["id"], rule, pending_rows(spark, extracted)
    )
    assert_rows_equal(selected_df.select("id", "name"), expected)


def test_tie_requires_distinct_rows_at_latest_commit_time(spark):
    duplicates = [(UPDATE, 1, "a", hour(2))] * 2 + [
        (UPDATE, 1, "b", hour(1)),
        (UPDATE, 1, "c", hour(1)),
    ]
    conflicting = [(UPDATE, 2, "a", hour(2)), (UPDATE, 2, None, hour(2))]
    undated = [(UPDATE, 3, "a", None), (UPDATE, 3, "b", None)]
    landing_df = pending_rows(
        spark, [*duplicates, *conflicting, *undated, (3, 4, "before image", hour(1))]
    )
    assert_rows_equal(
        audit_pending(landing_df, ["id"]).select("id", "tied"),
        [(1, False), (2, True), (3, True), (4, False)],
    )
    assert_rows_equal(
        find_suspect_keys(landing_df, ["id"]).select(
            "id", "bad_operation", "undated", "conflicting"
        ),
        [(2, False, False, True), (3, False, True, False), (4, True, False, False)],
    )


def test_stamp_preserves_existing_normalized_time(spark):
    landing_df = create_local_df(
        spark,
        [(UPDATE, 1, "a", hour(1), hour(2)), (None, 2, "b", None, None)],
        LANDING_SCHEMA,
    )
    restamped_df = stamp(stamp(landing_df, hour(3)), hour(4))
    assert_rows_equal(
        restamped_df.select("id", "normalized_time"), [(1, hour(2)), (2, hour(3))]
    )


def test_find_missing_landing_rows_matches_on_key_operation_and_commit_time(spark):
    expected = [
        (UPDATE, 1, "a", hour(1)),
        (UPDATE, 2, "a", None),
        (DELETE, 3, "a", hour(1)),
        (UPDATE, 4, "a", hour(1)),
    ]
    landed = [
        (UPDATE, 1, "b", hour(1)),
        (UPDATE, 2, "a", None),
        (UPDATE, 3, "a", hour(1)),
        (UPDATE, 4, "a", None),
    ]
    missing_df = find_missing_landing_rows(
        pending_rows(spark, expected), pending_rows(spark, landed), ["id"]
    )
    assert_rows_equal(missing_df.select("id"), [(3,), (4,)])
