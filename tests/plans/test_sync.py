"""Test syncs end to end: initial loads, incremental runs, rejected runs, and recovery from a failure at each step."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support.rows import LANDING_SCHEMA, assert_rows_equal, hour, lsn
from tests.support.shop import DESTINATION, ITEMS, ShopTable
from wakeline import MergeRule, Replicator, RunRefused, TableSpec, UnsupportedTable
from wakeline.layout import CONTROL_SCHEMA, DELETE, INSERT, UPDATE
from wakeline.operators.landing import pending
from wakeline.plans.catch_up import catch_up_daily, catch_up_in_batches
from wakeline.plans.incremental import Step
from wakeline.plans.reload import reload_expired
from wakeline.runtime import create_local_df

# Patch targets for injecting a failure before a run lands changes, merges them, marks them merged or releases its lock.
STEPS = [
    "wakeline.tables.landing.LandingTable.append_staged",
    "wakeline.plans.incremental.stage_merge",
    "wakeline.tables.landing.LandingTable.publish",
    "wakeline.tables.control.ControlTable.release",
]


def sync(replicator, table):
    return replicator.sync_table(table.source(), "dw", "main")


def get_last_lsn_and_sync_end(replicator):
    return replicator.control.read().select("last_lsn_synced", "last_sync_end").first()


def sync_with_failure_at(step, replicator, table):
    def fail(*_, **__):
        raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(step, fail)
        sync(replicator, table)


def test_initial_load_copies_all_rows_and_stores_lsn(
    replicator, items, replica, landing
):
    assert_rows_equal(replica.read(), items.rows.items())
    assert get_last_lsn_and_sync_end(replicator) == (lsn(1), hour(1000))
    assert not landing.current().exists


@pytest.mark.parametrize("rule", MergeRule)
def test_incremental_sync_lands_merges_and_marks_net_changes(
    replicator, items, replica, landing, rule
):
    items.commit(put={4: "drill"})
    items.commit(delete=[1])
    items.commit(put={2: "bracket"})
    items.commit(put={2: "brush"})
    report = sync(replace(replicator, rule=rule), items)

    assert (report.mode, report.rows_read) == ("INCREMENTAL", 3)
    assert_rows_equal(replica.read(), [(2, "brush"), (3, "chisel"), (4, "drill")])
    expected_changes = [
        (INSERT, 4, "drill", hour(2)),
        (DELETE, 1, "anvil", hour(3)),
        (UPDATE, 2, "brush", hour(5)),
    ]
    assert_rows_equal(landing.read(), [(*row, hour(1000)) for row in expected_changes])
    assert get_last_lsn_and_sync_end(replicator) == (lsn(5), hour(1000))


@pytest.mark.usefixtures("at_either_scale")
def test_replica_matches_source_after_each_sync_with_out_of_order_commit_times(
    replicator, items, replica
):
    rng = random.Random(11)
    for txn_count in (6, 0, 9):
        for _ in range(txn_count):
            upserts = {
                rng.randrange(8): rng.choice([None, "", "nut", "Nut"]) for _ in range(2)
            }
            items.commit(
                upserts,
                delete=[rng.choice(list(items.rows))],
                at=hour(rng.randrange(4)),
            )
        sync(replicator, items)
        assert_rows_equal(replica.read(), items.rows.items())


@pytest.mark.parametrize("step", STEPS)
def test_failed_sync_keeps_lock_and_lsn_until_resumed(
    replicator, items, replica, landing, step
):
    items.commit(put={2: "brush"}, delete=[1])
    sync_with_failure_at(step, replicator, items)
    assert get_last_lsn_and_sync_end(replicator) == (lsn(1), None)
    with pytest.raises(RunRefused, match="locked"):
        sync(replicator, items)

    # MergeRule.LITERAL is not idempotent: repeating a step would reinsert the deleted row.
    replace(replicator, rule=MergeRule.LITERAL).resume(items.source(), DESTINATION)
    assert_rows_equal(replica.read(), items.rows.items())
    assert_rows_equal(
        landing.read().select("id", "normalized_time"),
        [(1, hour(1000)), (2, hour(1000))],
    )
    assert get_last_lsn_and_sync_end(replicator) == (lsn(2), hour(1000))


@pytest.mark.parametrize("step", STEPS[1:])
def test_failed_sync_can_be_retried_after_lock_reset(
    replicator, items, replica, landing, step
):
    items.commit(put={2: "brush"}, delete=[1])
    sync_with_failure_at(step, replicator, items)
    items.commit(delete=[2], at=hour(0))
    replicator.control.reset_stale_locks(hour(1007), timedelta(hours=6))
    sync(replicator, items)
    assert_rows_equal(replica.read(), items.rows.items())
    assert pending(landing.read()).isEmpty()


def test_resume_marks_only_merged_rows(spark, replicator, items, landing):
    items.commit(put={2: "brush"})
    replicator.resume(items.source(), DESTINATION, until=Step.MERGED)
    landing.append(
        create_local_df(
            spark, [(INSERT, 9, "handed in", hour(9), None)], LANDING_SCHEMA
        )
    )
    replicator.resume(items.source(), DESTINATION)
    assert_rows_equal(pending(landing.read()).select("id"), [(9,)])


def test_full_reload_overwrites_replica_and_leaves_no_pending_changes(
    replicator, items, replica, landing
):
    items.commit(put={2: "outdated"})
    sync_with_failure_at(STEPS[1], replicator, items)
    items.commit(put={2: "brush"}, delete=[3])
    replicator.control.request_full_load(ITEMS)
    assert sync(replicator, items).mode == "FULL"
    assert_rows_equal(replica.read(), items.rows.items())
    assert pending(landing.read()).isEmpty()


def test_change_during_initial_load_is_applied_by_next_sync(
    spark, replicator, replica, monkeypatch
):
    table = ShopTable(spark, {1: "anvil"})
    source = table.source()

    def snapshot_then_change(_):
        table.commit(put={1: "axe"})
        return source.rows

    replicator.control.add(ITEMS)
    with monkeypatch.context() as patch:
        patch.setattr(type(source), "snapshot", snapshot_then_change)
        patch.setattr(type(source), "high_water_mark", lambda _: table.position)
        assert replicator.sync_table(source, "dw", "main").synced_lsn == lsn(1)
    sync(replicator, table)
    assert_rows_equal(replica.read(), [(1, "axe")])


def test_rejected_sync_leaves_control_table_unchanged(replicator, items):
    version_before = replicator.control.current()
    with pytest.raises(RunRefused, match="not_registered"):
        replicator.sync_table(items.source(), "dw", "main", destination_table="goods")
    with pytest.raises(RunRefused, match="incremental_not_allowed"):
        replicator.sync_table(items.source(), "dw", "main", modes=["FULL"])
    with pytest.raises(RunRefused, match="without a declared key"):
        replicator.sync_table(items.source(keys=()), "dw", "main")
    assert replicator.control.current() == version_before


def test_schema_change_requires_full_load_before_incremental_sync(
    replicator, items, replica
):
    def sync_without_name_column():
        source = items.source()
        return replicator.sync_table(
            replace(source, spec=replace(source.spec, types={"id": "INT64"})),
            "dw",
            "main",
        )

    sync(replicator, items)
    with pytest.raises(UnsupportedTable, match="needs a full load"):
        sync_without_name_column()
    replicator.control.request_full_load(ITEMS)
    assert sync_without_name_column().mode == "FULL"
    items.commit(delete=[1])
    assert sync_without_name_column().mode == "INCREMENTAL"
    assert_rows_equal(replica.read(), [(2,), (3,)])


def test_sync_without_commit_records_fails_and_stores_no_lsn(spark, replicator):
    replicator.control.add(ITEMS)
    with pytest.raises(LookupError, match="no commit records"):
        sync(replicator, ShopTable(spark, {}, commit_times={}))
    assert get_last_lsn_and_sync_end(replicator) == (None, None)


def test_daily_catch_up_continues_from_each_stored_lsn(replicator, items, replica):
    items.commit(put={2: "brush", 4: "drill"}, at=hour(2))
    items.commit(delete=[4], at=hour(50))
    runs = catch_up_daily(
        replace(replicator, rule=MergeRule.GUARDED), items.source(), DESTINATION
    )
    counts = {
        day.day: (run.inserted, run.updated, run.deleted) for day, run in runs.items()
    }
    assert counts == {3: (1, 1, 0), 5: (0, 1, 1)}
    assert_rows_equal(replica.read(), items.rows.items())
    assert get_last_lsn_and_sync_end(replicator) == (items.position, hour(1000))


def test_batched_catch_up_ends_at_latest_lsn(replicator, items, replica):
    for key in range(10, 16):
        items.commit(put={key: "nut"})
    items.commit()
    runs = catch_up_in_batches(replicator, items.source(), DESTINATION, batches=2)
    assert [run.replica.rows.read().count() for run in runs] == [6, 9]
    assert_rows_equal(replica.read(), items.rows.items())
    assert get_last_lsn_and_sync_end(replicator) == (items.position, hour(1000))


@pytest.mark.parametrize("take_over", [Replicator.resume, catch_up_daily])
def test_resume_and_catch_up_reject_shared_destination(
    spark, replicator, items, take_over
):
    conflicting_row = ("other", "items", lsn(500), DESTINATION, 1, hour(1), hour(2))
    replicator.control.import_rows(
        create_local_df(spark, [conflicting_row], CONTROL_SCHEMA)
    )
    items.commit(delete=[1])
    version_before = replicator.control.current()
    with pytest.raises(RunRefused, match="shared_destination"):
        take_over(replicator, items.source(), DESTINATION)
    assert replicator.control.current() == version_before


def test_expired_lsn_is_rejected_until_replica_is_reloaded(replicator, items, replica):
    items.commit(delete=[1])
    items.commit(put={2: "brush"})
    items.log, items.commit_times = items.log[1:], {3: hour(3)}
    with pytest.raises(RunRefused, match="position_expired"):
        sync(replicator, items)
    with pytest.raises(UnsupportedTable, match="needs a full load"):
        catch_up_daily(replicator, items.source(), DESTINATION)

    for action in ("RELOAD", "KEEP"):
        assert reload_expired(replicator, items.source(), lsn(3)) == [
            (DESTINATION, action, lsn(3))
        ]
    assert_rows_equal(replica.read(), items.rows.items())
    assert replica.superseded_folders() == []
    assert get_last_lsn_and_sync_end(replicator) == (lsn(3), hour(1000))


def rename_source_columns(source, column_mapping):
    """Return the source with renamed columns, prefixing the CDC metadata columns to avoid name collisions."""
    renamed_df = source.rows.withColumnsRenamed(column_mapping)
    log_df = source.log.toDF(
        "__$start_lsn", "__$seqval", "__$operation", *renamed_df.columns
    )
    spec = TableSpec.from_schema(
        "shop", "items", renamed_df.schema, renamed_df.columns[:1]
    )
    return replace(source, spec=spec, rows=renamed_df, log=log_df)


def test_source_columns_can_share_names_with_cdc_metadata_columns(
    spark, replicator, replica
):
    table = ShopTable(spark, {1: "anvil", 2: "bolt"})
    column_mapping = {"id": "Start_Lsn", "name": "operation"}
    replicator.control.add(ITEMS)
    replicator.sync_table(
        rename_source_columns(table.source(), column_mapping), "dw", "main"
    )
    table.commit(put={2: "brush", 3: "chisel"}, delete=[1])
    replicator.sync_table(
        rename_source_columns(table.source(), column_mapping), "dw", "main"
    )
    assert_rows_equal(
        replica.read().select(*column_mapping.values()), table.rows.items()
    )


@pytest.mark.parametrize("rule", [MergeRule.REPLACE, MergeRule.GUARDED])
def test_schema_evolution_adds_new_columns_and_keeps_dropped_columns(
    replicator, items, replica, landing, rule
):
    items.commit(put={3: "clamp"})
    items.commit()
    sync(replicator, items)
    items.commit(put={2: "brush", 4: "drill"}, delete=[1])
    evolving_replicator = replace(replicator, rule=rule, follow_columns=True)
    evolving_replicator.sync_table(
        rename_source_columns(items.source(), {"name": "title"}), "dw", "main"
    )
    assert_rows_equal(
        replica.read(), [(2, "bolt", "brush"), (3, "clamp", None), (4, None, "drill")]
    )
    assert_rows_equal(
        landing.read().where("id > 2").select("name", "title"),
        [("clamp", None), (None, "drill")],
    )


def test_published_tables_stay_current_after_incremental_and_full_syncs(
    spark, warehouse, replicator, items, replica
):
    assert warehouse.publish(DESTINATION) == (
        "`main`.`items`",
        "`main`.`items_changes`",
    )
    assert spark.sql("SELECT cdc_operation, name FROM main.items_changes").isEmpty()
    items.commit(put={2: "brush"}, delete=[1])
    sync(replicator, items)
    assert_rows_equal(spark.sql("SELECT * FROM main.items"), items.rows.items())
    assert_rows_equal(
        spark.sql("SELECT id, normalized_time FROM main.items_changes"),
        [(1, hour(1000)), (2, hour(1000))],
    )

    items.commit(delete=[3])
    replicator.control.request_full_load(ITEMS)
    sync(replicator, items)
    assert_rows_equal(spark.sql("SELECT * FROM main.items"), items.rows.items())
    version_before = replica.current()
    warehouse.publish(DESTINATION)
    assert replica.current() == version_before
