"""Type mappings and casts from source types to warehouse types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    rpad,
    substring,
    substring_index,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from wakeline.functions.lsn import lsn_to_hex
from wakeline.functions.names import quoted_col, quote
from wakeline.functions.times import truncate_to_millis

# Maps base type codes in the source database's catalog to warehouse types.
WAREHOUSE_TYPE_BY_CODE = {
    34: "BYTES",
    35: "STRING",
    36: "STRING",
    40: "DATE",
    41: "TIME",
    42: "DATETIME",
    43: "DATETIME",
    48: "INT64",
    52: "INT64",
    56: "INT64",
    58: "DATETIME",
    59: "FLOAT64",
    60: "FLOAT64",
    61: "DATETIME",
    62: "FLOAT64",
    98: "STRING",
    99: "STRING",
    104: "BOOL",
    106: "FLOAT64",
    108: "FLOAT64",
    122: "FLOAT64",
    127: "INT64",
    165: "BYTES",
    167: "STRING",
    173: "BYTES",
    175: "STRING",
    189: "STRING",
    231: "STRING",
    239: "STRING",
    240: "STRING",
    241: "STRING",
}

# Storage type for each warehouse type. TIME is a string because Spark cannot write a time of day to Parquet.
# No source type maps to NUMERIC. Declare it explicitly for decimals that would lose precision as doubles.
SPARK_TYPE_BY_WAREHOUSE_TYPE = {
    "BOOL": BooleanType(),
    "BYTES": BinaryType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "FLOAT64": DoubleType(),
    "INT64": LongType(),
    "NUMERIC": DecimalType(38, 9),
    "STRING": StringType(),
    "TIME": StringType(),
}

_WAREHOUSE_TYPE_BY_SPARK_TYPE = (
    (BooleanType, "BOOL"),
    (BinaryType, "BYTES"),
    (DateType, "DATE"),
    ((TimestampNTZType, TimestampType), "DATETIME"),
    (FractionalType, "FLOAT64"),
    (IntegralType, "INT64"),
    ((StringType, CharType, VarcharType), "STRING"),
)

_TIMESTAMP_MILLIS_PATTERN = r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,3})?)?"


def code_to_warehouse_type(col_name: str) -> Column:
    """Map a column of source type codes to warehouse types. Unknown codes become null."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in WAREHOUSE_TYPE_BY_CODE.items()
    )
    return expr(f"CASE {quote(col_name)} {when_clauses} END")


def spark_to_warehouse_type(data_type: DataType) -> str | None:
    """Return the warehouse type for a Spark type, or None for arrays, maps, structs and intervals."""
    return next(
        (
            name
            for classes, name in _WAREHOUSE_TYPE_BY_SPARK_TYPE
            if isinstance(data_type, classes)
        ),
        None,
    )


def cast_to_warehouse_type(field: StructField, warehouse_type: str) -> Column | None:
    """Return an expression that casts ``field`` to the warehouse type, or None if no cast is needed."""
    if warehouse_type == "DATETIME":
        return _to_timestamp_ntz_millis(field)
    if warehouse_type == "TIME":
        return _format_time_of_day(field)
    if warehouse_type == "STRING" and isinstance(field.dataType, BinaryType):
        return lsn_to_hex(quoted_col(field.name))
    target_type = SPARK_TYPE_BY_WAREHOUSE_TYPE[warehouse_type]
    return (
        None
        if field.dataType == target_type
        else quoted_col(field.name).cast(target_type)
    )


def _to_timestamp_ntz_millis(field: StructField) -> Column:
    """Convert to ``timestamp_ntz``, truncated to milliseconds.

    UTC offsets in strings are dropped, and timezone-aware timestamps are converted to UTC.
    """
    if isinstance(field.dataType, TimestampNTZType):
        return truncate_to_millis(field.name)
    if isinstance(field.dataType, TimestampType):
        epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        return expr(
            f"timestampadd(MILLISECOND, unix_millis({quote(field.name)}), {epoch})"
        )
    return regexp_extract(
        quoted_col(field.name).cast("string"), _TIMESTAMP_MILLIS_PATTERN, 0
    ).cast("timestamp_ntz")


def _format_time_of_day(field: StructField) -> Column:
    """Format a timestamp, or a time string of any fractional precision, as ``HH:mm:ss.ffffff``."""
    time_str = substring_index(quoted_col(field.name).cast("string"), " ", -1)
    fraction = rpad(substring(time_str, 10, 6), 6, "0")
    return concat(substring(time_str, 1, 8), lit("."), fraction)
