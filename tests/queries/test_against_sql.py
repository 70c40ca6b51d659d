"""Test that every query with a SQL equivalent returns exactly the same rows as DuckDB."""

from pathlib import Path

import pytest

from tests.support.duck import assert_matches_sql
from wakeline.queries.index import all_queries, sql_of

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if sql_of(query)]
QUERIES_REQUIRING_CONTROL_ROW = [
    "backlog_batches",
    "batched_catch_up",
    "composite_key_lost_changes",
    "expired_position_reload",
    "full_refresh",
    "incremental_sync",
    "incremental_sync_restart",
    "landing_append",
    "landing_missed_changes",
    "log_cleanup",
    "multi_destination_extract",
    "replica_publish",
    "replica_range_compare",
    "replica_reconcile",
    "replication_lag",
    "scheduled_sync_runs",
    "summary_from_changes",
    "sync_destinations",
    "wide_full_refresh",
    "wide_incremental_sync",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, str(folder)), sql_of(query), folder)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_CONTROL_ROW)
def test_query_matches_reference_sql_without_control_rows(
    spark, unregistered_folder, name
):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, str(unregistered_folder)), sql_of(query), unregistered_folder
    )


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[2] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`:" not in docs_text
    ] == []
