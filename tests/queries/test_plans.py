"""Test predicate pushdown, column pruning and shuffle counts by inspecting physical plans."""

import re

import pytest

from tests.support.rows import final_plan
from wakeline.queries.index import all_queries


@pytest.fixture
def plan_of(spark, configure, odd_folder):
    configure("spark.sql.maxMetadataStringLength", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: final_plan(all_queries()[name](spark, str(odd_folder)))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("change_range", "LessThanOrEqual(start_lsn"),
        ("composite_key_lost_changes", "GreaterThanOrEqual(start_lsn"),
        ("replica_reconcile", "GreaterThanOrEqual(start_lsn"),
        ("landing_latest_pending", "IsNull(normalized_time)"),
    ],
)
def test_filter_is_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in filters
        for filters in re.findall("PushedFilters: (.*), ReadSchema", plan_of(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "commit_time_lookup",
        "log_sequence_check",
        "merge_actions",
        "net_effects",
        "transaction_summary",
    ],
)
def test_key_only_query_prunes_value_columns(plan_of, name):
    assert not re.search("ReadSchema: .*(str_field|payload)", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "column_change_audit",
        "landing_latest_pending",
        "net_changes",
        "replica_reconcile",
        "rollback_changes",
    ],
)
def test_query_uses_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange ") == 1
