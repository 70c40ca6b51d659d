import pytest

from tests.support.rows import ROW_SCHEMA, assert_rows_equal, hour
from wakeline.operators import compare
from wakeline.operators.merge import merge
from wakeline.runtime import create_local_df


@pytest.fixture
def source(spark):
    return create_local_df(
        spark, [(1, None), (2, "a"), (3, "a"), (4, ""), (5, "a"), (6, "a")], ROW_SCHEMA
    )


@pytest.fixture
def replica(spark):
    return create_local_df(
        spark,
        [
            (1, None),
            (3, "a "),
            (4, None),
            (5, "a"),
            (5, "a"),
            (6, "a"),
            (6, "A"),
            (7, "a"),
        ],
        ROW_SCHEMA,
    )


def test_reconcile_reports_mismatch_type_and_cause(spark, source, replica):
    unread_keys_df = spark.range(1, 3)
    pending_keys_df = spark.range(2, 4).union(spark.range(8, 9))
    assert_rows_equal(
        compare.reconcile(source, replica, ["id"], unread_keys_df, pending_keys_df),
        [
            (2, "missing", 0, "unread"),
            (3, "changed", 1, "pending"),
            (4, "changed", 1, "drift"),
            (5, "repeated", 2, "drift"),
            (6, "repeated", 2, "drift"),
            (7, "extra", 1, "drift"),
        ],
    )


def test_distinguishes_exact_duplicates_from_conflicts(source, replica):
    assert_rows_equal(
        compare.summarize_replica_duplicates(source, replica, ["id"]),
        [(5, 2, 1, True, 2), (6, 2, 2, True, 1)],
    )


def test_merging_repair_changes_leaves_nothing_to_repair(source, replica):
    repaired_df = merge(
        replica, compare.build_repair_changes(source, replica, ["id"], hour(0)), ["id"]
    )
    assert_rows_equal(repaired_df.distinct(), source)
    assert compare.build_repair_changes(source, repaired_df, ["id"], hour(0)).isEmpty()


def test_compare_blocks_detects_swapped_values_and_ignores_in_flight_keys(spark):
    source_df = create_local_df(
        spark, [(-2, "a"), (-1, "b"), (0, "a"), (1, "b"), (2, "c")], ROW_SCHEMA
    )
    replica_df = create_local_df(
        spark, [(-2, "b"), (-1, "a"), (0, "b"), (1, "a"), (2, "c")], ROW_SCHEMA
    )
    blocks_df = compare.compare_blocks(
        source_df, replica_df, ["id"], in_flight=spark.range(2), block_size=4
    )
    assert_rows_equal(blocks_df, [(-4, 2, 2, False), (0, 1, 1, True)])


def test_drift_estimate_is_exact_when_all_keys_are_sampled(source, replica):
    assert_rows_equal(compare.estimate_drift(source, replica, ["id"]), [(7, 6, 6 / 7)])
    assert_rows_equal(
        compare.estimate_drift(source.limit(0), replica.limit(0), ["id"]),
        [(0, 0, None)],
    )


def test_clustered_drift_estimate_is_accurate_and_deterministic(spark):
    source_df = spark.range(360_000).selectExpr("id", "'right' AS name")
    replica_df = spark.range(20_000, 400_000).selectExpr(
        "id", "if(id < 60000, 'wrong', 'right') AS name"
    )
    estimate = compare.estimate_drift(source_df, replica_df, ["id"]).first()
    assert estimate.sampled_ids == 40_000
    assert estimate.share == pytest.approx(0.25, abs=0.01)
    assert (
        compare.estimate_drift(source_df.repartition(5), replica_df, ["id"]).first()
        == estimate
    )
