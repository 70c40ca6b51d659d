import pytest

from tests.support.rows import ROW_SCHEMA, assert_rows_equal, final_plan
from wakeline.layout import DELETE, INSERT, UPDATE
from wakeline.operators.merge import MergeRule, merge, merge_actions
from wakeline.runtime import create_local_df

REPLICA = [
    (1, "old"),
    (2, "old"),
    (2, "copy"),
    (3, "old"),
    (3, "copy"),
    (4, "old"),
    (5, "twice"),
    (5, "twice"),
]
CHANGES = [
    (INSERT, 1, None),
    (UPDATE, 2, "new"),
    (DELETE, 3, "old"),
    (None, 4, "unknown"),
    (UPDATE, 6, "new"),
    (DELETE, 7, "ghost"),
    (None, 8, "unknown"),
]
REPLACED = [(1, None), (2, "new"), (4, "old"), (5, "twice"), (5, "twice"), (6, "new")]
GUARDED = [*REPLACED, (2, "new"), (8, "unknown")]
EXPECTED = {
    MergeRule.REPLACE: REPLACED,
    MergeRule.GUARDED: GUARDED,
    MergeRule.LITERAL: [*GUARDED, (7, "ghost")],
}


@pytest.fixture
def replica(spark):
    return create_local_df(spark, REPLICA, ROW_SCHEMA)


@pytest.fixture
def changes(spark):
    return create_local_df(spark, CHANGES, f"cdc_operation bigint, {ROW_SCHEMA}")


@pytest.mark.parametrize("rule", MergeRule)
def test_merge_handles_duplicates_and_unmatched_changes_per_rule(
    replica, changes, rule
):
    assert_rows_equal(merge(replica, changes, ["id"], rule), EXPECTED[rule])


@pytest.mark.parametrize("rule", [MergeRule.REPLACE, MergeRule.GUARDED])
def test_replace_and_guarded_merges_are_idempotent(spark, changes, rule):
    assert_rows_equal(
        merge(
            create_local_df(spark, EXPECTED[rule], ROW_SCHEMA), changes, ["id"], rule
        ),
        EXPECTED[rule],
    )


def test_replaying_literal_merge_reinserts_deleted_row(spark, changes):
    merged_df = create_local_df(spark, EXPECTED[MergeRule.LITERAL], ROW_SCHEMA)
    assert_rows_equal(
        merge(merged_df, changes, ["id"], MergeRule.LITERAL), [*GUARDED, (3, "old")]
    )


@pytest.mark.parametrize("rule", MergeRule)
def test_key_only_table_matches_on_full_composite_key(spark, rule):
    replica_df = create_local_df(spark, [(1, 1), (1, 2), (2, 1)], "a int, b int")
    changes_df = create_local_df(
        spark,
        [(DELETE, 1, 1), (UPDATE, 1, 2), (INSERT, 2, 2)],
        "cdc_operation int, a int, b int",
    )
    assert_rows_equal(
        merge(replica_df, changes_df, ["a", "b"], rule), [(1, 2), (2, 1), (2, 2)]
    )


@pytest.mark.parametrize("rule", MergeRule)
def test_supports_special_characters_in_column_names_and_non_leading_key(spark, rule):
    schema = "`net, price` string, `item.no` int"
    replica_df = create_local_df(spark, [("old", 1), ("old", 2)], schema)
    changes_df = create_local_df(
        spark, [(UPDATE, "new", 1), (INSERT, "new", 3)], f"cdc_operation int, {schema}"
    )
    assert_rows_equal(
        merge(replica_df, changes_df, ["item.no"], rule),
        [("new", 1), ("old", 2), ("new", 3)],
    )


def test_small_batch_merge_does_not_shuffle_replica(spark, configure, changes):
    configure("spark.sql.autoBroadcastJoinThreshold", "10kb")
    replica_df = spark.range(10_000).selectExpr("id", "'old' AS name")
    assert "hashpartitioning" not in final_plan(merge(replica_df, changes, ["id"]))


def test_merge_requires_key_columns(replica, changes):
    with pytest.raises(ValueError, match="without a key"):
        merge(replica, changes, [])


def test_classifies_merge_action_for_each_change(replica, changes):
    assert_rows_equal(
        merge_actions(replica, changes, ["id"]).select("id", "matched_rows", "action"),
        [
            (1, 1, "UPDATE"),
            (2, 2, "UPDATE"),
            (3, 2, "DELETE"),
            (4, 1, "NONE"),
            *((key, 0, "INSERT") for key in (6, 7, 8)),
        ],
    )
