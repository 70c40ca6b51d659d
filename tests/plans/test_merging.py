"""Test merging batches that are too large to broadcast."""

import re

import pytest

from tests.support.rows import assert_rows_equal, final_plan
from wakeline.operators.merge import MergeRule, merge
from wakeline.plans.merging import merge_into
from wakeline.settings import HOT_KEY_ROWS
from wakeline.tables.buckets import BucketSpec


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def batch(spark, step):
    return spark.range(0, 1200, step).selectExpr(
        "if(id % 2 = 0, 1, 4) AS cdc_operation", "id", f"'new {step}' AS name"
    )


@pytest.mark.parametrize("rule", MergeRule)
def test_only_changes_are_shuffled_after_first_large_merge(
    spark, replica, rule, monkeypatch
):
    expected_df = replica.overwrite(
        spark.range(1010).selectExpr("id % 1000 AS id", "'old' AS name")
    ).rows.read()
    merge_into(replica, batch(spark, 3), ["id"], rule)
    plans, original_write = [], BucketSpec.write
    monkeypatch.setattr(
        BucketSpec,
        "write",
        lambda *args: plans.append(final_plan(args[1])) or original_write(*args),
    )

    merge_into(replica, batch(spark, 5), ["id"], rule)
    merge_into(replica, batch(spark, 7), ["id"], rule)

    assert len(plans) == 2
    for plan in plans:
        assert "Bucketed: true" in plan and "Bucketed: false" not in plan
        assert set(
            re.findall(r"Exchange hash.*?(Range|FileScan)", plan, re.DOTALL)
        ) == {"Range"}
    for step in (3, 5, 7):
        expected_df = merge(expected_df, batch(spark, step), ["id"], rule)
    assert_rows_equal(replica.read(), expected_df)
    assert len(replica.read().inputFiles()) <= 2 * replica.current().rows.buckets.count


def test_replica_with_hot_key_is_salted_instead_of_bucketed(spark, configure, replica):
    configure(HOT_KEY_ROWS.name, 100)
    initial_df = replica.overwrite(
        spark.range(900).selectExpr("if(id % 3 = 0, 3, id) AS id", "'old' AS name")
    ).rows.read()
    assert (
        merge_into(replica, batch(spark, 3), ["id"], MergeRule.GUARDED).rows.buckets
        is None
    )
    assert_rows_equal(
        replica.read(), merge(initial_df, batch(spark, 3), ["id"], MergeRule.GUARDED)
    )
