from pyspark.sql.functions import col

from tests.support.rows import assert_rows_equal
from tests.support.shop import ShopTable
from wakeline.plans.summary import Summary


def test_summary_sync_matches_replica_and_is_idempotent(spark, replica):
    table = ShopTable(spark, {1: "nut", 2: "nut", 3: "bolt"})
    summary = Summary({"name": col("name")}, ["id"])
    summary.start(table.source(), replica, table.position)
    table.commit(put={2: None, 4: "nut"}, delete=[3])

    for _ in range(2):
        version = summary.sync(table.source(), replica)
        assert_rows_equal(summary.read(version), [("nut", 2, 5), (None, 1, 2)])
        assert_rows_equal(version.rows.read(), table.rows.items())
