"""Audit lossy conversions from source types to warehouse types."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    substring_index,
    translate,
)
from pyspark.sql.types import DecimalType, StringType, StructField, TimestampNTZType

from wakeline.functions.names import quoted_col, quote
from wakeline.functions.times import truncate_to_millis
from wakeline.runtime import create_empty_df
from wakeline.spec import TableSpec

# Any decimal with up to this many significant digits round-trips through a double.
DOUBLE_DIGITS = 15

_RESULT_SCHEMA = (
    "column_name string, loss string, filled bigint, lossy bigint, affected_ids bigint"
)


def audit_conversion_losses(df: DataFrame, spec: TableSpec, id_col: str) -> DataFrame:
    """Return one row of counts per column and type of possible conversion loss.

    ``filled`` counts non-null values, ``lossy`` counts values that lose information, and ``affected_ids``
    counts the distinct ``id_col`` values with at least one loss. All are computed in a single pass.
    """
    schema = df.schema
    checks = [
        (name, loss, cond)
        for name, dtype in spec.types.items()
        for loss, cond in _loss_conditions(schema[name], dtype)
    ]
    if not checks:
        return create_empty_df(df.sparkSession, _RESULT_SCHEMA)
    counts_df = df.groupBy(quote(id_col)).agg(
        *(
            count(quote(name)).alias(f"filled_{i}")
            for i, (name, _, _) in enumerate(checks)
        ),
        *(count_if(cond).alias(f"lossy_{i}") for i, (_, _, cond) in enumerate(checks)),
    )
    totals = (
        struct(
            lit(name),
            lit(loss),
            expr(f"coalesce(sum(filled_{i}), 0)"),
            expr(f"coalesce(sum(lossy_{i}), 0)"),
            expr(f"count_if(lossy_{i} > 0)"),
        )
        for i, (name, loss, _) in enumerate(checks)
    )
    return counts_df.agg(
        array(*totals).cast(f"array<struct<{_RESULT_SCHEMA}>>").alias("totals")
    ).select(inline("totals"))


def _loss_conditions(
    field: StructField, warehouse_type: str
) -> Iterator[tuple[str, Column]]:
    value = quoted_col(field.name)
    is_string = isinstance(field.dataType, StringType)
    if warehouse_type == "FLOAT64" and isinstance(field.dataType, DecimalType):
        digits = translate(substring_index(value.cast("string"), "E", 1), "-.", "")
        yield "digits", length(btrim(digits, lit("0"))) > DOUBLE_DIGITS
    elif warehouse_type == "DATETIME" and isinstance(field.dataType, TimestampNTZType):
        yield "sub_millisecond", value != truncate_to_millis(field.name)
    elif warehouse_type == "DATETIME" and is_string:
        yield "sub_millisecond", value.rlike(r"\.\d{3}0*[1-9]")
        yield "offset", value.rlike(r"[+-](?!00:00)\d\d:\d\d$")
    elif warehouse_type == "TIME" and is_string:
        yield "sub_microsecond", value.rlike(r"\.\d{6}0*[1-9]")
