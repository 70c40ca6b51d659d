"""Test database-wide replication planning and fan-out from one change log to multiple destinations."""

import pytest

from tests.support.odd_database import make_empty_tables, write_extracts
from tests.support.rows import assert_rows_equal, hour, lsn
from tests.support.shop import ShopTable
from wakeline import Extracts
from wakeline.layout import CONTROL_SCHEMA
from wakeline.plans.fan_out import land_for_destinations
from wakeline.plans.fleet import sync_fleet
from wakeline.runtime import create_local_df

INT, UNMAPPED = 56, 250

# Each table is named after its skip reason. Fields: name, schema, CDC enabled, column types, has key.
INVALID_TABLES = [
    ("ambiguous_table", "sales", True, [INT], True),
    ("ambiguous_table", "stock", True, [INT], True),
    ("no_columns", "dbo", True, [], False),
    ("no_key", "dbo", True, [INT], False),
    ("no_source_rows", "sales", True, [INT], True),
    ("not_captured", "dbo", False, [INT], True),
    ("unmapped_type", "dbo", True, [INT, UNMAPPED], True),
]
TABLE_WITHOUT_FILES = ("lost", "dbo", True, [INT], True)


def idle(table, destination=None, database="shop", position=1):
    return (
        database,
        table,
        lsn(position),
        destination or f"dw.main.{table}",
        1,
        hour(1),
        hour(1),
    )


@pytest.fixture
def database(spark, tmp_path):
    tables, columns, index_columns = [], [], []
    for table_id, (name, schema, cdc_enabled, type_ids, has_key) in enumerate(
        [*INVALID_TABLES, TABLE_WITHOUT_FILES]
    ):
        tables.append((table_id, schema, name, cdc_enabled))
        columns += [
            (table_id, column_id, f"column {column_id}", type_id, type_id)
            for column_id, type_id in enumerate(type_ids)
        ]
        index_columns.append((table_id, 1, has_key, 0, 1))
    catalog = {
        "catalog_tables": tables,
        "catalog_columns": columns,
        "catalog_index_columns": index_columns,
    }
    return Extracts(
        spark,
        "shop",
        str(write_extracts(make_empty_tables() | catalog, tmp_path)),
        logs={"lost": "lost_log"},
    )


def test_unrunnable_replications_report_reason_and_leave_control_rows_unchanged(
    spark, replicator, database
):
    control_rows = [
        idle(name) for name in {"unknown_table", *(name for name, *_ in INVALID_TABLES)}
    ]
    control_rows += [
        idle("other_database", "dw.main.both", database="SHOP"),
        idle("lost", "dw.main.both"),
        idle("lost"),
    ]
    replicator.control.import_rows(create_local_df(spark, control_rows, CONTROL_SCHEMA))

    outcomes_df = sync_fleet(replicator, database)
    skipped_df = outcomes_df.where("status = 'skipped'").select("table_name", "reason")
    assert_rows_equal(
        skipped_df,
        [
            ("lost", "shared_destination"),
            *((row[1], row[1]) for row in control_rows[:-2]),
        ],
    )
    assert "PATH_NOT_FOUND" in outcomes_df.where("status = 'failed'").first().reason
    assert_rows_equal(replicator.control.read(), control_rows)


def test_fan_out_writes_unread_changes_to_each_destination_landing_table(
    spark, warehouse
):
    items = ShopTable(spark, {})
    items.commit(put={1: "anvil", 2: "bolt"})
    items.commit(put={2: "brush"})
    control_rows = [
        idle("items", "behind"),
        idle("items", "behind", position=3),
        idle("items", "recent", position=3),
    ]
    land_for_destinations(
        items.source(), create_local_df(spark, control_rows, CONTROL_SCHEMA), warehouse
    )
    assert_rows_equal(
        warehouse.landing("behind").read().select("id", "name"),
        [(1, "anvil"), (2, "brush")],
    )
    assert_rows_equal(
        warehouse.landing("recent").read().select("id", "name"), [(2, "brush")]
    )
