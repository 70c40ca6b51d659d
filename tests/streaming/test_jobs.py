"""Test streaming jobs against empty files, late and duplicate changes, restarts, and a retry of the last batch."""

import pytest

from tests.support.rows import (
    COMMITS_SCHEMA,
    LANDING_SCHEMA,
    LOG,
    ROW_SCHEMA,
    assert_rows_equal,
    make_commits_df,
    final_plan,
    hour,
    make_log_df,
    lsn,
)
from wakeline import TableSpec
from wakeline.functions.lsn import format_lsn
from wakeline.layout import DELETE, INSERT, LOG_ORDER, UPDATE
from wakeline.operators.changes import to_warehouse_changes
from wakeline.runtime import as_schema, create_local_df
from wakeline.settings import APPLIED_FOLDERS
from wakeline.streaming.history import maintain_history
from wakeline.streaming.landing import append_changes_to_landing
from wakeline.streaming.ledger import Ledger, commit_ledgers
from wakeline.streaming.replay import Replay
from wakeline.streaming.replica import (
    APPLIED,
    apply_changes,
    apply_latest_changes,
    merge_landing_stream,
)
from wakeline.streaming.totals import count_by_hour, aggregate_transactions

SPEC = TableSpec("shop", "items", {"id": "INT64", "name": "STRING"}, ("id",))
ON_TIME_CHANGES = [
    (1, 0, INSERT, 1, "first"),
    (3, 0, UPDATE, 1, "third"),
    (3, 1, DELETE, 2, "gone"),
]
LATE_CHANGES = [
    (2, 0, UPDATE, 1, "second"),
    (2, 1, UPDATE, 2, "gone"),
    (3, 2, INSERT, 3, "new"),
    *ON_TIME_CHANGES[:2],
]


@pytest.fixture
def table(warehouse):
    return warehouse.table("result")


def deliver_late_changes(spark, feeds, job):
    feeds.run(job, log=make_log_df(spark, []))
    feeds.run(job, log=make_log_df(spark, LATE_CHANGES * 2))
    feeds.repeat_last_batch(job)


@pytest.mark.usefixtures("at_either_scale")
def test_late_changes_do_not_revert_updates_or_restore_deleted_rows(
    spark, feeds, table
):
    table.overwrite(
        create_local_df(
            spark, [(2, "old"), (2, "old"), (9, "twice"), (9, "twice")], ROW_SCHEMA
        )
    )
    job = apply_changes(feeds.stream("log", LOG), table, SPEC)
    feeds.run(job, log=make_log_df(spark, ON_TIME_CHANGES))
    assert_rows_equal(table.read(), [(1, "third"), (9, "twice"), (9, "twice")])
    deliver_late_changes(spark, feeds, job)
    assert_rows_equal(
        table.read(), [(1, "third"), (3, "new"), (9, "twice"), (9, "twice")]
    )


def test_skips_changes_already_covered_by_batch_run(spark, feeds, table):
    table.overwrite(
        create_local_df(spark, [(1, "third")], ROW_SCHEMA), lsn=format_lsn(lsn(3))
    )
    job = apply_changes(feeds.stream("log", LOG), table, SPEC)
    feeds.run(
        job, log=make_log_df(spark, [*LATE_CHANGES[:2], (4, 0, INSERT, 4, "fourth")])
    )
    assert_rows_equal(table.read(), [(1, "third"), (4, "fourth")])


def test_ledger_compacts_folders_and_prunes_them_by_lsn_range(spark, configure, table):
    configure(APPLIED_FOLDERS.name, 3)

    def open_ledger():
        return Ledger.open(table, table.current(), "seen", as_schema(LOG))

    for txn in range(22):
        staged_batch = table.stage(make_log_df(spark, [(txn, 0, INSERT, txn, "")]))
        commit_ledgers(
            table.current(), open_ledger().extend(staged_batch, (lsn(txn), lsn(txn)))
        )

    # The 22 batches are compacted into four pages of 9, 9, 3 and 1 batches.
    assert len(open_ledger().files.paths) == 4
    assert_rows_equal(open_ledger().files.read().select("id"), spark.range(22))
    assert_rows_equal(
        open_ledger().reaching((lsn(0), lsn(0))).read().select("id"), spark.range(9)
    )


def test_compacting_applied_changes_preserves_tombstones(spark, configure, table):
    configure(APPLIED_FOLDERS.name, 3)
    table.create_if_missing(ROW_SCHEMA)
    for change in [*ON_TIME_CHANGES, *LATE_CHANGES[:2]]:
        apply_latest_changes(
            to_warehouse_changes(make_log_df(spark, [change]), SPEC),
            table,
            SPEC.keys,
            LOG_ORDER,
        )
    assert_rows_equal(table.read(), [(1, "third")])
    assert table.current().parts[APPLIED].read().count() == 2


def test_landing_rows_are_merged_by_commit_time_across_batches(spark, feeds, table):
    table.create_if_missing(ROW_SCHEMA)
    job = merge_landing_stream(feeds.stream("landing", LANDING_SCHEMA), table, ["id"])
    initial_rows = [
        (UPDATE, 1, "b", hour(2), None),
        (DELETE, 2, "a", hour(2), None),
        (UPDATE, 3, "undated", None, None),
    ]
    stale_rows = [(UPDATE, 1, "a", hour(2), None), (UPDATE, 2, "a", hour(1), None)]
    skipped_rows = [
        (None, 1, "unknown", hour(9), None),
        (DELETE, 1, "merged", hour(9), hour(10)),
    ]
    for rows in (
        initial_rows,
        [*stale_rows, *skipped_rows, (UPDATE, 3, "dated", hour(0), None)],
    ):
        feeds.run(job, landing=create_local_df(spark, rows, LANDING_SCHEMA))
    assert_rows_equal(table.read(), [(1, "b"), (3, "dated")])


def test_each_change_is_appended_once_with_commit_time_known_at_ingestion(
    spark, feeds, table
):
    commit_times = {1: hour(1)}
    job = append_changes_to_landing(
        feeds.stream("log", LOG),
        lambda: make_commits_df(spark, commit_times),
        table,
        SPEC,
    )
    feeds.run(job, log=make_log_df(spark, ON_TIME_CHANGES))
    commit_times[2] = hour(2)
    deliver_late_changes(spark, feeds, job)
    expected = [
        (lsn(txn), lsn(seq), *rest, commit_times.get(txn), None)
        for txn, seq, *rest in {*ON_TIME_CHANGES, *LATE_CHANGES}
    ]
    assert_rows_equal(table.read(), expected)


def test_hourly_counts_deduplicate_changes(spark, configure, feeds, table):
    configure(APPLIED_FOLDERS.name, 2)
    job = count_by_hour(
        feeds.stream("log", LOG),
        lambda: make_commits_df(spark, {1: hour(1.1), 3: hour(1.9)}),
        table,
    )
    feeds.run(job, log=make_log_df(spark, ON_TIME_CHANGES))
    assert_rows_equal(table.read(), [(hour(1), 1, 1, 1)])
    deliver_late_changes(spark, feeds, job)
    assert_rows_equal(table.read(), [(hour(1), 2, 1, 1), (None, 0, 2, 0)])


@pytest.mark.usefixtures("at_either_scale")
def test_transaction_is_aggregated_whether_changes_or_commit_arrive_first(
    spark, configure, feeds, table
):
    configure(APPLIED_FOLDERS.name, 2)
    job = aggregate_transactions(
        feeds.stream("log", LOG), feeds.stream("commits", COMMITS_SCHEMA), table
    )
    feeds.run(
        job,
        log=make_log_df(spark, ON_TIME_CHANGES),
        commits=make_commits_df(spark, {2: None, 4: hour(4)}),
    )
    assert table.read().isEmpty()
    feeds.run(job, commits=make_commits_df(spark, {3: hour(3)}))
    deliver_late_changes(spark, feeds, job)
    assert_rows_equal(
        table.read().drop("committed"),
        [(lsn(2), None, 2, 0, lsn(1)), (lsn(3), hour(3), 3, 1, lsn(2))],
    )


@pytest.mark.usefixtures("at_either_scale")
def test_late_change_corrects_adjacent_history_versions(spark, feeds, table):
    job = maintain_history(feeds.stream("log", LOG), table, ["id"], ["name"])
    feeds.run(job, log=make_log_df(spark, ON_TIME_CHANGES))
    assert_rows_equal(
        table.read().select("version", "name", "to_lsn"),
        [(1, "first", lsn(3)), (2, "third", None)],
    )
    deliver_late_changes(spark, feeds, job)
    assert_rows_equal(
        table.read().select("version", "name", "to_lsn"),
        [
            (1, "first", lsn(2)),
            (2, "second", lsn(3)),
            (3, "third", None),
            (1, "gone", lsn(3)),
            (1, "new", None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_on_time_change_does_not_rewrite_files_of_closed_versions(spark, feeds, table):
    def get_first_version_paths():
        return table.read().where("version = 1").select("_metadata.file_path").collect()

    job = maintain_history(feeds.stream("log", LOG), table, ["id"], ["name"])
    feeds.run(job, log=make_log_df(spark, ON_TIME_CHANGES))
    paths_before = get_first_version_paths()
    feeds.run(job, log=make_log_df(spark, [(4, 0, UPDATE, 1, "fourth")]))
    assert table.read().count() == 3
    assert get_first_version_paths() == paths_before


def test_micro_batches_use_adaptive_execution_for_skewed_joins(spark, feeds):
    plans = []
    job = feeds.stream("log", LOG).writeStream.foreachBatch(
        lambda batch_df, _: plans.append(final_plan(batch_df.distinct()))
    )
    feeds.run(job, log=make_log_df(spark, ON_TIME_CHANGES))
    assert "AdaptiveSparkPlan" in plans[0]


def test_replay_delivers_all_rows_in_stored_order(spark, tmp_path):
    spark.range(900).write.parquet(str(tmp_path / "stored"))
    replay, batches = Replay(spark, deliveries=3), []
    stream_df = replay.stream(
        spark.read.parquet(str(tmp_path / "stored")), in_order=True
    )
    replay.run(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(sorted(batch_df.collect()))
        )
    )
    assert len(batches) == 3
    assert [row.id for batch in batches for row in batch] == list(range(900))


def test_replay_reads_multi_file_table_in_place(spark, tmp_path):
    spark.range(900, numPartitions=6).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    replay = Replay(spark, deliveries=3)
    batches = []
    stream_df = replay.stream(stored_df).select("id", "_metadata.file_path")
    replay.run(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
    )
    assert [len(batch) for batch in batches] == [300] * 3
    assert_rows_equal(
        [row for batch in batches for row in batch],
        stored_df.select("id", "_metadata.file_path"),
    )
