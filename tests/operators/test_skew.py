"""Test that a hot key with a third of the rows is handled by partial aggregation, salting or an AQE skew join."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support.rows import assert_rows_equal, final_plan
from wakeline.operators.changes import net_changes, with_commit_time
from wakeline.operators.history import build_row_versions
from wakeline.operators.joins import join_aggregate, salted_join
from wakeline.operators.merge import MergeRule, merge
from wakeline.settings import CHUNK_ROWS, HOT_KEY_ROWS


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a hot id, using Spark's default skew join rules with much lower size thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    configure("spark.sql.shuffle.partitions", 32)
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "md5(string(id)) AS name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "first_key", [0, 1], ids=["hot key matched", "hot key unmatched"]
)
def test_salted_join_matches_unsalted_join_with_different_key_types(
    spark, configure, skewed, how, first_key
):
    configure(HOT_KEY_ROWS.name, 1000)
    lookup_df = spark.range(first_key, 5000).selectExpr("int(id) AS id", "-id AS found")
    salted_df = salted_join(skewed, lookup_df, ["id"], how)
    unsalted_df = skewed.join(lookup_df, "id", how)
    assert salted_df.dtypes == unsalted_df.dtypes
    assert_rows_equal(salted_df, unsalted_df)


def test_salted_join_distributes_hot_key_without_aqe(spark, configure, skewed):
    configure(HOT_KEY_ROWS.name, 1000)
    configure("spark.sql.adaptive.enabled", "false")
    partition_counts_df = (
        salted_join(skewed, spark.range(5000), ["id"], "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 10_000


@pytest.mark.parametrize("rule", MergeRule)
def test_merge_uses_skew_join_for_hot_replica_key(spark, skewed, rule):
    changes_df = spark.range(1, 5000).selectExpr(
        "4 AS cdc_operation", "id", "'new' AS name"
    )
    assert "skew=true" in final_plan(merge(skewed, changes_df, ["id"], rule))


def test_commit_time_lookup_uses_skew_join_for_bulk_transaction(spark, skewed):
    commits_df = spark.range(5000).selectExpr(
        "id AS start_lsn", "localtimestamp() AS tran_end_time"
    )
    assert "skew=true" in final_plan(
        with_commit_time(skewed.withColumnRenamed("id", "start_lsn"), commits_df)
    )


def test_row_versions_use_skew_joins_for_bulk_transaction_with_hot_key(
    spark, configure, skewed
):
    configure(CHUNK_ROWS.name, 100)
    log_df = skewed.selectExpr(
        "id AS start_lsn",
        "name AS seqval",
        "4 AS operation",
        "if(name < '8', '', name) AS key",
    )
    commits_df = spark.range(5000).selectExpr(
        "id AS start_lsn", "localtimestamp() AS tran_end_time"
    )
    assert (
        final_plan(build_row_versions(log_df, commits_df, ["key"], [])).count(
            "skew=true"
        )
        == 2
    )


def test_join_with_own_aggregate_uses_skew_join(skewed):
    counts_df = skewed.groupBy("id").agg(count("*").alias("copies"))
    assert "skew=true" in final_plan(join_aggregate(skewed, counts_df, ["id"]))


def test_net_changes_partially_aggregates_before_single_shuffle(skewed):
    log_df = skewed.selectExpr(
        "name AS start_lsn", "name AS seqval", "4 AS operation", "id"
    )
    _, pre_shuffle_plan = final_plan(net_changes(log_df, ["id"])).split("Exchange")
    assert "partial_max" in pre_shuffle_plan
