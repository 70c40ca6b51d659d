from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.rows import (
    LANDING_SCHEMA,
    ROW_SCHEMA,
    assert_rows_equal,
    hour,
    make_log_df,
    lsn,
)
from tests.support.shop import ShopTable
from wakeline.layout import DELETE, UPDATE
from wakeline.operators.landing import pending
from wakeline.plans.merging import merge_pending
from wakeline.plans.repair import purge_undeleted_rows, repair_replica, restore_deleted
from wakeline.plans.upkeep import (
    cluster_by_key,
    compact_landing,
    quarantine_suspect_keys,
    trim_log,
)
from wakeline.runtime import create_local_df

OUTDATED = [(UPDATE, 1, "a", hour(1), hour(2)), (DELETE, 2, "a", hour(1), hour(2))]
LAST_MERGED = [(DELETE, 1, "a", hour(3), hour(4)), (UPDATE, 2, "b", None, hour(4))]
VALID_CHANGES = [(DELETE, 2, "b", hour(5), None)]
SUSPECT_CHANGES = [(UPDATE, 3, "c", hour(5), None), (None, 3, "d", hour(6), None)]


@pytest.fixture
def filled(spark, landing):
    landing.append(
        create_local_df(
            spark,
            OUTDATED + LAST_MERGED + VALID_CHANGES * 2 + SUSPECT_CHANGES,
            LANDING_SCHEMA,
        )
    )
    return landing


def test_trim_log_keeps_required_changes_and_removes_duplicates(spark, warehouse):
    changes = [(commit_no, 0, UPDATE, 1, "") for commit_no in (1, 1, 2, 2, 2, 3)]
    trimmed_log = warehouse.table("log")
    assert trim_log(make_log_df(spark, changes), lsn(2), trimmed_log) == (2, 2, 2)
    assert_rows_equal(trimmed_log.read(), make_log_df(spark, changes[-2:]))


def test_compaction_keeps_pending_changes_and_is_idempotent(filled):
    for _ in range(2):
        compact_landing(filled, ["id"])
        assert_rows_equal(filled.read(), LAST_MERGED + VALID_CHANGES + SUSPECT_CHANGES)
        assert_rows_equal(filled.unsettled().read(), VALID_CHANGES + SUSPECT_CHANGES)


def test_quarantines_all_pending_rows_for_suspect_key(warehouse, filled):
    quarantine = warehouse.table("quarantine")
    batch = warehouse.table("batch")
    quarantine_suspect_keys(filled.read(), ["id"], quarantine, batch)
    assert_rows_equal(quarantine.read(), SUSPECT_CHANGES)
    assert_rows_equal(batch.read(), VALID_CHANGES * 2)


def test_row_ignored_by_merge_stays_pending(spark, replica, filled):
    replica.overwrite(create_local_df(spark, [(2, "b")], ROW_SCHEMA))
    merge_pending(replica, filled, ["id"], hour(7))
    assert_rows_equal(replica.read(), [(3, "c")])
    assert_rows_equal(pending(filled.read()), SUSPECT_CHANGES[1:])


@pytest.mark.usefixtures("at_either_scale")
def test_purges_only_keys_whose_last_merged_change_is_delete(spark, replica, filled):
    replica.overwrite(
        create_local_df(spark, [(1, "a"), (1, "a"), (2, "b")], ROW_SCHEMA)
    )
    assert_rows_equal(
        purge_undeleted_rows(replica, filled.read(), ["id"]), [(1, 2, hour(3), hour(4))]
    )
    assert_rows_equal(purge_undeleted_rows(replica, filled.read(), ["id"]), [])
    assert_rows_equal(replica.read(), [(2, "b")])


def test_previously_pending_changes_do_not_revert_repair(spark, replica, filled):
    table = ShopTable(spark, {2: "b", 4: "missing"})
    replica.overwrite(create_local_df(spark, [(1, "extra"), (2, "b")], ROW_SCHEMA))
    repair_replica(table.source(), replica, filled, hour(9))
    merge_pending(replica, filled, ["id"], hour(10))
    assert_rows_equal(replica.read(), table.rows.items())


def test_restored_copy_is_published_only_if_keys_are_unique(spark, warehouse):
    log_df = make_log_df(spark, [(1, 0, DELETE, 2, "gone")])
    target = warehouse.table("copy")
    with pytest.raises(ValueError, match="would not be unique"):
        restore_deleted(
            create_local_df(spark, [(5, "a"), (5, "b")], ROW_SCHEMA),
            log_df,
            "id",
            {},
            target,
        )
    assert not target.current().exists
    restore_deleted(
        create_local_df(spark, [(5, "a")], ROW_SCHEMA), log_df, "id", {}, target
    )
    assert_rows_equal(target.read(), [(5, "a"), (6, "gone")])


def test_clustering_writes_files_with_disjoint_key_ranges(spark, configure, replica):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    replica.overwrite(spark.range(1000).repartition(5))
    clustered_df = cluster_by_key(replica, ["id"]).rows.read()
    ranges_df = (
        clustered_df.groupBy("_metadata.file_path")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .orderBy("low")
    )
    assert [
        current.low - previous.high
        for previous, current in pairwise(ranges_df.collect())
    ] == [1] * 7
    assert_rows_equal(clustered_df, spark.range(1000))
