"""Tests for mapping source types to warehouse types and converting their values."""

import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from wakeline import TableSpec, UnsupportedTable
from wakeline.runtime import as_schema, create_local_df

MAX_MONEY_VALUE = Decimal("922337203685477.5807")
(SINGLE_PRECISION_TENTH,) = struct.unpack("f", struct.pack("f", 0.1))


@pytest.mark.parametrize(
    ("source_type", "declared", "value", "stored_type", "expected"),
    [
        ("tinyint", None, -128, "bigint", -128),
        ("bigint", None, 2**63 - 1, "bigint", 2**63 - 1),
        ("float", None, 0.1, "double", SINGLE_PRECISION_TENTH),
        ("decimal(19,4)", None, MAX_MONEY_VALUE, "double", float(MAX_MONEY_VALUE)),
        ("decimal(19,4)", "NUMERIC", MAX_MONEY_VALUE, "decimal(38,9)", MAX_MONEY_VALUE),
        ("boolean", None, False, "boolean", False),
        ("date", None, date.max, "date", date.max),
        ("binary", None, b"", "binary", b""),
        ("binary", "STRING", b"\x00\xab", "string", "0x00AB"),
        ("string", None, " ", "string", " "),
        ("string", "TIME", "23:59:59.9999999", "string", "23:59:59.999999"),
        ("string", "TIME", "08:00:00", "string", "08:00:00.000000"),
        (
            "timestamp_ntz",
            "TIME",
            datetime(1970, 1, 1, 8, 0, 1, 500),
            "string",
            "08:00:01.000500",
        ),
        (
            "timestamp_ntz",
            None,
            datetime.max,
            "timestamp_ntz",
            datetime.max.replace(microsecond=999_000),
        ),
        (
            "timestamp",
            None,
            datetime(2025, 3, 9, 2, 0, 0, 999, UTC),
            "timestamp_ntz",
            datetime(2025, 3, 9, 2),
        ),
        (
            "string",
            "DATETIME",
            "2025-03-09 02:00:00.0009999 +05:45",
            "timestamp_ntz",
            datetime(2025, 3, 9, 2),
        ),
    ],
)
def test_converts_value_to_warehouse_type(
    spark, source_type, declared, value, stored_type, expected
):
    source_df = create_local_df(
        spark, [(value,), (None,)], f"`odd. name` {source_type}"
    )
    spec = TableSpec.from_schema(
        "shop", "items", source_df.schema, declared={"odd. name": declared}
    )
    converted_df = spec.replica_rows(source_df)
    assert converted_df.dtypes == [("odd. name", stored_type)]
    assert converted_df.schema == spec.replica_schema
    assert converted_df.collect() == [(expected,), (None,)]


def test_landing_schema_adds_cdc_metadata_to_replica_columns():
    spec = TableSpec("shop", "items", {"name": "STRING", "id": "INT64"}, keys=("id",))
    assert spec.landing_schema.names == [
        "cdc_operation",
        "name",
        "id",
        "change_datetime",
        "normalized_time",
    ]
    assert spec.values == ["name"]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("schema", "options", "complaint"),
    [
        ("id int, tags array<string>", {}, r"no warehouse type for \['tags'\]"),
        ("id int, id string", {}, "occurs twice"),
        ("id int, ID string", {}, "differ in more than case"),
        ("id int", {"keys": ["number"]}, "key columns"),
        ("id int", {"declared": {"number": "INT64"}}, "types are declared for"),
    ],
)
def test_from_schema_rejects_unsupported_table(schema, options, complaint):
    with pytest.raises(UnsupportedTable, match=complaint):
        TableSpec.from_schema("shop", "items", as_schema(schema), **options)


@pytest.mark.parametrize(
    ("other_column", "keys", "complaint"),
    [
        ("name", (), "without a declared key"),
        ("Change_Datetime", ("id",), "use the names"),
    ],
)
def test_require_mergeable_raises_descriptive_error(other_column, keys, complaint):
    spec = TableSpec("shop", "items", {"id": "INT64", other_column: "STRING"}, keys)
    with pytest.raises(UnsupportedTable, match=complaint):
        spec.require_mergeable()
