import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.functions.lsn import (
    collect_lsn,
    format_lsn,
    hex_to_lsn,
    lsn_to_hex,
    parse_lsn,
)
from wakeline.runtime import create_local_df

ASCENDING_LSNS = [
    bytes(10),
    bytes(9) + b"\x7f",
    bytes(9) + b"\x80",
    b"\x7f" + b"\xff" * 9,
    b"\x80" + bytes(9),
    b"\xff" * 10,
]
INVALID_LSN_STRINGS = [
    "",
    "None",
    "0x12",
    "0" * 22,
    "0x" + "0" * 21,
    "0x" + "g" * 20,
    "0x" + "0" * 20 + "\n",
]


@pytest.fixture
def positions(spark):
    return create_local_df(
        spark, [(lsn,) for lsn in [None, *reversed(ASCENDING_LSNS)]], "lsn binary"
    )


def test_lsn_parses_case_insensitively_and_formats_as_uppercase():
    assert format_lsn(parse_lsn("0X00007f9F005b9ff80001")) == "0x00007F9F005B9FF80001"


@pytest.mark.parametrize("text", [*INVALID_LSN_STRINGS, None, bytes(10)])
def test_parse_lsn_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="not a log position"):
        parse_lsn(text)


def test_binary_and_hex_lsns_sort_as_unsigned_integers(positions):
    hex_df = positions.dropna().select("lsn", lsn_to_hex("lsn").alias("text"))
    expected = [(lsn, format_lsn(lsn)) for lsn in ASCENDING_LSNS]
    assert hex_df.orderBy("lsn").collect() == expected
    assert hex_df.orderBy("text").collect() == expected


def test_lsn_column_round_trips_through_hex(positions):
    assert (
        positions.select(hex_to_lsn(lsn_to_hex("lsn"))).collect() == positions.collect()
    )


@pytest.mark.parametrize("text", INVALID_LSN_STRINGS)
def test_hex_to_lsn_rejects_invalid_strings(spark, text):
    with pytest.raises(SparkRuntimeException, match="not a log position"):
        create_local_df(spark, [(text,)], "text string").select(
            hex_to_lsn(col("text"))
        ).collect()


def test_collect_lsn_returns_value_or_none_for_empty_input(positions):
    assert collect_lsn(positions, F.max("lsn")) == ASCENDING_LSNS[-1]
    assert collect_lsn(positions.limit(0), F.max("lsn")) is None
