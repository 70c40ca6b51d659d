import pytest
from pyspark.sql.functions import lit

from tests.support.rows import (
    ROW_SCHEMA,
    assert_rows_equal,
    make_commits_df,
    hour,
    make_log_df,
    lsn,
)
from tests.support.shop import ShopTable
from wakeline.layout import DELETE, INSERT, UPDATE
from wakeline.operators import history
from wakeline.operators.merge import merge
from wakeline.runtime import create_local_df


def test_delete_closes_version_and_reinsert_continues_numbering(spark):
    changes = [
        (1, 0, INSERT, 1, "a"),
        (2, 0, UPDATE, 1, "b"),
        (3, 0, DELETE, 1, "b"),
        (4, 0, INSERT, 1, "c"),
    ]
    commits_df = make_commits_df(spark, {1: hour(1), 3: hour(3), 4: hour(2)})
    assert_rows_equal(
        history.build_row_versions(
            make_log_df(spark, changes * 2), commits_df, ["id"], ["name"]
        ),
        [
            (1, 1, "a", hour(1), None, False),
            (1, 2, "b", None, hour(3), False),
            (1, 3, "c", hour(2), None, True),
        ],
    )


def test_audit_updates_decodes_multibyte_update_mask(spark):
    columns = ["id", *(f"c{i}" for i in range(1, 10))]
    schema = (
        "start_lsn binary, seqval binary, operation int, update_mask binary, "
        + " int, ".join(columns)
        + " int"
    )
    insert_row = (lsn(1), lsn(0), INSERT, None, *[0] * 10)
    update_row = (lsn(2), lsn(0), UPDATE, b"\x02\x82", *[0] * 9, None)
    audit_df = history.audit_updates(
        create_local_df(spark, [insert_row, update_row], schema), ["id"], columns
    )
    assert_rows_equal(
        audit_df.select("written_columns", "changed_columns"), [("c1,c7,c9", "c9")]
    )


def test_detects_sequence_breaks_from_previous_operation(spark):
    operations = [UPDATE, INSERT, DELETE, DELETE, UPDATE, DELETE, INSERT]
    log_df = make_log_df(
        spark,
        [(txn_id, 0, operation, 1, "") for txn_id, operation in enumerate(operations)],
    )
    assert_rows_equal(
        history.find_sequence_breaks(log_df, ["id"]).select("start_lsn", "problem"),
        [
            (lsn(1), "insert_of_live_row"),
            (lsn(3), "delete_of_deleted_row"),
            (lsn(4), "update_of_deleted_row"),
        ],
    )


def test_merging_rollback_changes_restores_earlier_snapshot(spark):
    table = ShopTable(spark, {1: "older than the log"})
    table.commit(put={2: "a", 3: None, 4: "a", 5: "a"})
    snapshot_rows = dict(table.rows)
    snapshot_lsn = table.position
    table.commit(put={2: "b", 3: "b", 6: "new", 7: "short-lived"}, delete=[1, 4])
    table.commit(put={4: "back"}, delete=[2, 7])
    source = table.source()
    rollback_df = history.build_rollback_changes(
        source.log, ["id"], ["name"], snapshot_lsn
    )
    assert_rows_equal(
        rollback_df.select("id", "recoverable"),
        [(key, True) for key in (1, 2, 3, 4, 6)],
    )
    assert_rows_equal(merge(source.rows, rollback_df, ["id"]), snapshot_rows.items())


def test_update_of_row_predating_log_is_not_recoverable(spark):
    rollback_df = history.build_rollback_changes(
        make_log_df(spark, [(2, 0, UPDATE, 1, "new")]), ["id"], ["name"], lsn(1)
    )
    assert_rows_equal(rollback_df, [(1, UPDATE, None, False)])


def test_rollback_across_capture_gap_is_not_recoverable(spark):
    before_gap = [
        (1, 0, INSERT, 1, "live"),
        (1, 1, DELETE, 2, "gone"),
        (1, 2, INSERT, 3, "live"),
    ]
    after_gap = [
        (2, 0, INSERT, 1, "again"),
        (2, 1, DELETE, 2, "again"),
        (2, 2, INSERT, 3, "again"),
        (3, 0, DELETE, 3, ""),
    ]
    rollback_df = history.build_rollback_changes(
        make_log_df(spark, before_gap + after_gap), ["id"], ["name"], lsn(1)
    )
    assert_rows_equal(
        rollback_df,
        [(1, UPDATE, None, False), (2, DELETE, None, False), (3, INSERT, None, False)],
    )


def test_finds_order_inversions_for_null_tied_or_decreasing_commit_times(spark):
    commits_df = make_commits_df(
        spark, {1: hour(5), 2: None, 3: hour(5), 4: hour(4), 5: hour(6)}
    )
    initial_changes = [(1, key, UPDATE, key, "z") for key in range(2, 7)]
    latest_changes = [(i, 0, UPDATE, i, "a") for i in range(2, 6)] + [
        (4, 1, UPDATE, 6, "z")
    ]
    inversions_df = history.find_commit_order_inversions(
        make_log_df(spark, initial_changes + latest_changes),
        commits_df,
        ["id"],
        ["name"],
    )
    assert_rows_equal(
        inversions_df.select("id", "cause"),
        [(2, "undated"), (3, "same_time"), (4, "clock_set_back")],
    )


@pytest.mark.usefixtures("at_either_scale")
def test_restored_rows_get_consecutive_ids_above_historical_max(spark):
    deleted_keys = range(-30, 90, 3)
    log_df = make_log_df(
        spark,
        [
            (1, seqval, DELETE, key, "")
            for seqval, key in enumerate([*deleted_keys, 100])
        ],
    )
    source_df = create_local_df(spark, [(100, "still there")], ROW_SCHEMA)
    later_inserts_df = make_log_df(spark, [(2, 0, INSERT, 500, "")])
    restored_df = history.build_restored_rows(
        source_df, log_df.union(later_inserts_df), "id", {"name": lit("default")}
    )
    assert_rows_equal(
        restored_df,
        [(new_id, "default", key) for new_id, key in enumerate(deleted_keys, 501)],
    )
