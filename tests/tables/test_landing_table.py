import pytest

from tests.support.rows import LANDING_SCHEMA, assert_rows_equal, hour
from wakeline.layout import UPDATE
from wakeline.plans.upkeep import compact_landing
from wakeline.runtime import create_local_df
from wakeline.tables.table import ConcurrentUpdateError


@pytest.fixture
def landing(warehouse):
    return warehouse.landing("dw.main.items")


def append_change(landing, key):
    landing.append(
        create_local_df(
            landing.spark, [(UPDATE, key, "a", hour(0), None)], LANDING_SCHEMA
        )
    )


@pytest.mark.usefixtures("at_either_scale")
def test_row_appended_during_merge_stays_pending(landing):
    append_change(landing, 1)
    merge_input = landing.unsettled()
    append_change(landing, 2)
    landing.mark_merged(merge_input, hour(5))
    assert_rows_equal(
        landing.read().select("id", "normalized_time"), [(1, hour(5)), (2, None)]
    )


def test_next_merge_does_not_reread_merged_rows(landing):
    for key in (1, 2):
        append_change(landing, key)
        assert_rows_equal(landing.unsettled().read().select("id"), [(key,)])
        landing.mark_merged(landing.unsettled(), hour(key))
    assert_rows_equal(
        landing.read().select("id", "normalized_time"), [(1, hour(1)), (2, hour(2))]
    )


def test_mark_merged_raises_after_concurrent_compaction(landing):
    append_change(landing, 1)
    merge_input = landing.unsettled()
    compact_landing(landing, ["id"])
    with pytest.raises(ConcurrentUpdateError):
        landing.mark_merged(merge_input, hour(5))
    assert_rows_equal(
        landing.unsettled().read().select("id", "normalized_time"), [(1, None)]
    )
