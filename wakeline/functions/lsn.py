"""Log sequence numbers (LSNs): 10 bytes compared as unsigned, or a string of ``0x`` and 20 hex digits.

Jobs use the binary form, which supports Parquet predicate pushdown and is half the size to shuffle.
The hex form has the same sort order and is used for display and parameters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error, substring, unhex, when

# The smallest and largest possible LSNs, used as bounds for open-ended ranges.
MIN_LSN = bytes(10)
MAX_LSN = b"\xff" * 10

_LSN_PATTERN = re.compile("0[xX][0-9A-Fa-f]{20}")


def parse_lsn(hex_lsn: str) -> bytes:
    """Parse a hex string into a 10-byte LSN. Raise ValueError on invalid input."""
    if not isinstance(hex_lsn, str) or not _LSN_PATTERN.fullmatch(hex_lsn):
        raise ValueError(
            f"{hex_lsn!r} is not a log position: expected 0x and 20 hex digits"
        )
    return bytes.fromhex(hex_lsn[2:])


def format_lsn(lsn: bytes | None) -> str | None:
    """Format an LSN as a hex string, passing None through."""
    return None if lsn is None else "0x" + lsn.hex().upper()


def lsn_literal(lsn: bytes | None) -> Column:
    """Return an LSN as a binary literal. None becomes null, which never matches a comparison."""
    return lit(None).cast("binary") if lsn is None else lit(lsn)


def lsn_to_hex(lsn: Column | str) -> Column:
    """Convert a binary LSN column to hex strings."""
    return concat(lit("0x"), F.hex(lsn))


def hex_to_lsn(hex_lsn: Column) -> Column:
    """Convert a hex string column to binary LSNs. Nulls are preserved, and malformed values fail the job."""
    parse_error = raise_error(
        concat(hex_lsn, lit(" is not a log position: expected 0x and 20 hex digits"))
    )
    return when(~hex_lsn.rlike(rf"\A{_LSN_PATTERN.pattern}\z"), parse_error).otherwise(
        unhex(substring(hex_lsn, 3, 20))
    )


def collect_lsn(df: DataFrame, agg_expr: Column) -> bytes | None:
    """Aggregate ``df`` to a single LSN and collect it for use as a literal in later query plans."""
    (lsn,) = df.agg(agg_expr).first()
    return None if lsn is None else bytes(lsn)


def with_hex_lsns(df: DataFrame, *col_names: str) -> DataFrame:
    """Return ``df`` with the given LSN columns formatted as hex strings."""
    return df.withColumns({name: lsn_to_hex(name) for name in col_names})
