import json
from datetime import date, datetime

import pytest

from tests.support.odd_database import NUMBERS, DST_GAP_TIME, TEXTS
from tests.support.rows import assert_rows_equal
from wakeline.plans.record_load import load_records
from wakeline.runtime import as_schema, create_local_df
from wakeline.sources.records import write_records

SCHEMA = "id bigint, name string, price double, seen timestamp_ntz"

# Synthetic lines, each with a different JSON syntax error or schema violation.
MALFORMED_LINES = [
    "",
    "null",
    "7",
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1,}',
    "{'id': 1}",
    '{"id": 1} and more',
    '{"id": 1}, {"id": 2}',
    '{"id": 1}{"id": 2}',
    '{"id": 1}, null]} {',
    '{"id": "?"}',
    '{"id": "1"}',
    '{"id": ""}',
    '{"id": 1.5}',
    '{"id": 9223372036854775808}',
    '{"name": 5}',
    '{"name": {"first": "a"}}',
    '{"price": "1.5"}',
    '{"price": NaN}',
    '{"seen": 1741487400}',
    '{"seen": "2025"}',
    '{"seen": "2025-02-30T00:00:00.000"}',
]


@pytest.fixture
def load(spark, warehouse, tmp_path):
    """Provide a function that loads ``records`` and returns the loaded rows and the quarantined lines."""

    def run_load(schema):
        quarantine_path = str(tmp_path / "quarantine")
        loaded = load_records(
            str(tmp_path / "records"),
            as_schema(schema),
            warehouse.landing("items"),
            quarantine_path,
        )
        return loaded.rows.read(), [
            row.value for row in spark.read.text(quarantine_path).collect()
        ]

    return run_load


def test_write_records_produces_standard_json_lines(spark, tmp_path):
    rows = [
        (2**63 - 1, name, price, DST_GAP_TIME) for name in TEXTS for price in NUMBERS
    ]
    write_records(create_local_df(spark, rows, SCHEMA), str(tmp_path / "records"))
    lines = [
        line
        for path in tmp_path.glob("records/part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    records = [json.loads(line) for line in lines]
    assert {tuple(record) for record in records} == {("id", "name", "price", "seen")}
    assert_rows_equal(
        [record.values() for record in records],
        [(*row[:3], "2025-03-09T02:30:00.999") for row in rows],
    )


def test_round_trip_preserves_all_warehouse_types(spark, tmp_path, load):
    schema = "`a.text` string, number double, day date, time timestamp_ntz, bytes binary, flag boolean"
    other_values = [
        (date.max, datetime(2025, 3, 9, 2, 30, 0, 1000), b"", True),
        (date.min, datetime.min, b"\xff", False),
    ]
    rows = [
        (text, number, *rest)
        for text in TEXTS
        for number in NUMBERS
        for rest in [*other_values, [None] * 4]
    ]
    write_records(create_local_df(spark, rows, schema), str(tmp_path / "records"))
    loaded_df, quarantined_lines = load(schema)
    assert quarantined_lines == []
    assert_rows_equal(loaded_df, rows)


def test_malformed_lines_are_quarantined_unchanged(tmp_path, load):
    valid_lines = [
        ' {"seen": "2025-03-09T02:30:00", "price": 3, "id": 1, "unknown": [1]} ',
        '{"name": null}',
    ]
    (tmp_path / "records").write_text("\n".join(MALFORMED_LINES + valid_lines))
    loaded_df, quarantined_lines = load(SCHEMA)
    assert sorted(quarantined_lines) == sorted(MALFORMED_LINES)
    assert_rows_equal(
        loaded_df,
        [(1, None, 3.0, datetime(2025, 3, 9, 2, 30)), (None, None, None, None)],
    )
