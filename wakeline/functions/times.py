"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps in a daylight saving gap by an hour. The helpers here avoid those functions.
"""

from __future__ import annotations

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit

from wakeline.functions.names import quote


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: datetime | None) -> Column:
    """Return a naive datetime as a ``timestamp_ntz`` literal. None becomes a typed null."""
    if moment is None:
        return expr("CAST(NULL AS TIMESTAMP_NTZ)")
    if moment.tzinfo is not None:
        raise ValueError(f"{moment} has a time zone, but stored times have none")
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def zone_free_literal(value: Any) -> Column:
    """Return a collected value as a literal. Unlike ``lit``, this maps datetimes to ``timestamp_ntz``."""
    return time_literal(value) if isinstance(value, datetime) else lit(value)


def truncate_to_millis(col_name: str) -> Column:
    """Truncate a timestamp column to millisecond precision."""
    ts_col = quote(col_name)
    # Time zone offsets are whole seconds, so the cast to TIMESTAMP_LTZ preserves fractional seconds.
    return expr(
        f"timestampadd(MICROSECOND, -pmod(unix_micros(CAST({ts_col} AS TIMESTAMP_LTZ)), 1000), {ts_col})"
    )


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    ts_col = quote(col_name)
    return expr(
        f"timestampadd(HOUR, hour({ts_col}), CAST(date({ts_col}) AS TIMESTAMP_NTZ))"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down, so -0.5 becomes -1."""
    return floor(_exact_seconds(start, end)).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor(_exact_seconds(start, end) * 1000).cast("bigint")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
