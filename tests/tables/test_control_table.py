from datetime import timedelta

import pytest

from tests.support.rows import assert_rows_equal, hour, lsn
from tests.support.shop import ITEMS
from wakeline.functions.lsn import format_lsn
from wakeline.layout import CONTROL_SCHEMA
from wakeline.runtime import parallel_map, create_local_df

IDLE_ROW = ("shop", "items", lsn(5), ITEMS.destination, 1, hour(1), hour(2))


@pytest.fixture
def control(spark, warehouse):
    control = warehouse.control()
    control.import_rows(create_local_df(spark, [IDLE_ROW], CONTROL_SCHEMA))
    return control


def test_only_one_concurrent_job_acquires_the_lock(spark, warehouse, control):
    claims = parallel_map(
        spark,
        lambda _: warehouse.control().claim({ITEMS: {}}, hour(3))[ITEMS],
        range(4),
    )
    assert sorted(claim.refusal or claim.mode for claim in claims) == [
        "INCREMENTAL",
        "locked",
        "locked",
        "locked",
    ]
    assert_rows_equal(control.read(), [(*IDLE_ROW[:5], hour(3), None)])


def test_rejected_claim_does_not_acquire_a_lock(control):
    unregistered = ITEMS._replace(database="SHOP")
    claims = control.claim(
        {ITEMS: {"INCREMENTAL": "not today"}, unregistered: {}}, hour(3)
    )
    assert (claims[ITEMS].refusal, claims[unregistered].refusal) == (
        "not today",
        "not_registered",
    )
    assert_rows_equal(control.read(), [IDLE_ROW])


def test_replication_resumes_from_last_lsn_after_stale_lock_reset(control):
    control.claim({ITEMS: {}}, hour(3))
    assert (
        control.reset_stale_locks(hour(10), timedelta(hours=6)).first().held_seconds
        == 7 * 3600
    )
    assert control.reset_stale_locks(hour(10), timedelta(hours=6)).isEmpty()
    assert control.claim({ITEMS: {}}, hour(11))[ITEMS].from_lsn == lsn(5)


def test_enabling_replication_with_duplicate_control_rows_raises(control):
    control.append(control.read())
    control.switch(ITEMS, on=False)
    with pytest.raises(ValueError, match="several control rows"):
        control.switch(ITEMS, on=True)


def test_full_load_request_for_unknown_replication_raises(control):
    with pytest.raises(LookupError, match="not in the control table"):
        control.request_full_load(ITEMS._replace(table="itmes"))


def test_each_captured_table_is_registered_once(spark, control):
    tables = [("items", True), ("Items", True), ("Items", True), ("notes", False)]
    catalog_df = create_local_df(
        spark, tables, "table_name string, is_tracked_by_cdc boolean"
    )
    new_row = ("shop", "Items", None, "dw.raw.Items", 1, None, None)
    assert_rows_equal(control.register(catalog_df, "shop", "dw", "raw"), [new_row])
    assert_rows_equal(control.register(catalog_df, "shop", "dw", "raw"), [])
    assert_rows_equal(control.read(), [IDLE_ROW, new_row])


def test_import_normalizes_schema_and_never_rewinds_lsn(spark, control):
    external_df = create_local_df(
        spark,
        [
            (1, "shop", "items", destination, format_lsn(lsn(1)), None, None)
            for destination in (ITEMS.destination, None)
        ],
        """Active smallint, database_name string, table_name string, destination string, last_lsn_synced string,
           last_sync_start timestamp_ntz, last_sync_end timestamp_ntz""",
    )
    control.import_rows(external_df)
    control.import_rows(external_df)
    assert_rows_equal(
        control.read(), [IDLE_ROW, ("shop", "items", lsn(1), None, 1, None, None)]
    )
