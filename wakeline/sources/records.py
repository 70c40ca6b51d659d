"""Serialize and parse JSON Lines, the format used for warehouse loads and changes from external systems."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    replace,
    schema_of_variant,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wakeline.functions.names import quote_all

# Output timestamp format: ISO 8601 without a time zone, truncated to milliseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Column that holds the raw line when a record fails validation.
REJECTED = "_rejected"

# These are valid inside a JSON string, but some readers treat them as line terminators.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"

_WRITE_OPTIONS = {"timestampNTZFormat": TIME_FORMAT, "ignoreNullFields": "false"}
_READ_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def to_record(df: DataFrame) -> Column:
    """Serialize each row as a JSON object, including null fields."""
    record = to_json(struct(*quote_all(df.columns)), _WRITE_OPTIONS)
    for character in _UNICODE_LINE_BREAKS:
        record = replace(record, lit(character), lit(f"\\u{ord(character):04x}"))
    return record


def write_records(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as UTF-8 JSON Lines."""
    df.select(to_record(df)).write.text(output_dir)


def parse_records(
    lines: DataFrame, schema: StructType, raw_line_column: str | None = None
) -> DataFrame:
    """Parse each JSON line in ``value`` using ``schema``, capturing invalid lines in ``REJECTED``.

    A line is valid if it is exactly one JSON object whose values have the declared types. Missing
    fields are read as null. Spark's parser is too permissive in two ways, both handled in a single pass:

    - It ignores trailing content. Each line is therefore wrapped in an envelope ending in a randomly
      named sentinel field, which the parser only reaches if nothing follows the object.
    - It coerces any value to a string. String fields are therefore parsed as variants to preserve the JSON type.
    """
    string_columns = {
        field.name for field in schema if isinstance(field.dataType, StringType)
    }
    fields = [
        (
            StructField(field.name, VariantType())
            if field.name in string_columns
            else field
        )
        for field in schema
    ]
    sentinel = f"end_{uuid.uuid4().hex}"
    records_type = ArrayType(StructType(fields))
    envelope_schema = (
        StructType()
        .add("records", records_type)
        .add(sentinel, "boolean")
        .add("unparsed", "string")
    )
    wrapped = concat(lit('{"records":['), "value", lit(f',null],"{sentinel}":true}}'))
    parsed_df = lines.select(
        "value", from_json(wrapped, envelope_schema, _READ_OPTIONS).alias("json")
    )

    record = get("json.records", 0)
    is_valid = (
        expr(f"json.unparsed IS NULL AND json.{sentinel} AND size(json.records) = 2")
        & record.isNotNull()
    )
    for name in sorted(string_columns):
        is_valid &= record[name].try_cast("string").isNull() | (
            schema_of_variant(record[name]) == "STRING"
        )
    return parsed_df.select(
        *(
            record[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ),
        *([col("value").alias(raw_line_column)] if raw_line_column else []),
        when(is_valid, None).otherwise(col("value")).alias(REJECTED),
    )
