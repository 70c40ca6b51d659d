from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from tests.support.rows import assert_rows_equal, hour
from tests.support.shop import ShopTable
from wakeline.functions.lsn import format_lsn
from wakeline.plans.roll_forward import (
    copy_as_of,
    load_and_catch_up,
    merge_with_soft_deletes,
    sync_atomically,
)


@pytest.fixture
def orders(spark):
    return ShopTable(spark, {1: "open", 2: "open"}, "orders")


def test_catch_up_makes_snapshot_with_partial_transaction_consistent(orders, replica):
    before_df = orders.source().rows
    orders.commit(put={2: "paid", 3: "open"}, delete=[1])
    source = orders.source()
    inconsistent_df = before_df.where("id = 1").union(source.rows.where("id = 2"))
    version = load_and_catch_up(replace(source, rows=inconsistent_df), replica)
    assert_rows_equal(version.rows.read(), orders.rows.items())
    assert version.properties["lsn"] == format_lsn(orders.position)


def test_point_in_time_copy_includes_all_transactions_up_to_its_lsn(orders, warehouse):
    snapshot_df = orders.source().rows
    orders.commit(put={1: "clock ahead"}, at=hour(9))
    orders.commit(delete=[2], at=hour(4))
    orders.commit(put={3: "too late"}, at=hour(5))
    target = warehouse.table("copy")
    assert_rows_equal(
        copy_as_of(orders.source(), snapshot_df, hour(4), target).rows.read(),
        [(1, "clock ahead")],
    )
    assert_rows_equal(
        copy_as_of(orders.source(), snapshot_df, hour(0), target).rows.read(),
        snapshot_df,
    )


def test_row_stays_soft_deleted_until_key_is_reinserted(orders, replica):
    replica.overwrite(orders.source().rows)
    unchanged_row = (2, "open", False, None)
    orders.commit(delete=[1])
    assert_rows_equal(
        merge_with_soft_deletes(orders.source(), replica).rows.read(),
        [(1, "open", True, hour(2)), unchanged_row],
    )
    orders.commit(put={1: "back"})
    assert_rows_equal(
        merge_with_soft_deletes(orders.source(), replica).rows.read(),
        [(1, "back", False, hour(3)), unchanged_row],
    )


def test_related_replicas_sync_atomically(spark, orders, warehouse):
    payments = ShopTable(spark, {}, "payments", orders.commit_times)
    replicas = warehouse.table("shop")
    first_version = sync_atomically([orders.source(), payments.source()], replicas)
    orders.commit(put={1: "paid"})
    payments.commit(put={1: "cash"})

    valid_source = payments.source()
    failing_source = replace(
        valid_source,
        log=valid_source.log.where(raise_error("made-up failure").isNull()),
    )
    with pytest.raises(SparkRuntimeException):
        sync_atomically([orders.source(), failing_source], replicas)
    assert replicas.current().number == first_version.number

    second_version = sync_atomically([orders.source(), valid_source], replicas)
    assert_rows_equal(second_version.parts["orders"].read(), orders.rows.items())
    assert_rows_equal(second_version.parts["payments"].read(), payments.rows.items())
    assert second_version.properties["lsn"] == format_lsn(orders.position)
