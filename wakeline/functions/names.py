"""Helpers for referencing source columns whose names may contain special characters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each identifier in ``names``."""
    return [quote(name) for name in names]


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as a string literal for Spark SQL statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quote(name))


def exclude_names(names: Iterable[str], *excluded: str) -> list[str]:
    """Return ``names`` without the excluded ones, preserving order."""
    return [name for name in names if name not in excluded]
