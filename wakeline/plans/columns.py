"""Schema evolution for a replica and its landing table when the source adds or drops columns."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql.types import StructType

from wakeline.functions.names import exclude_names
from wakeline.layout import landing_schema
from wakeline.spec import TableSpec, UnsupportedTable
from wakeline.tables.table import ROWS, Table

_log = logging.getLogger(__name__)


def require_same_columns(spec: TableSpec, replica: Table) -> None:
    """Raise ``UnsupportedTable``, asking for a full load, if the replica's columns differ from the source's."""
    replica_files = replica.current().rows
    if not replica_files.fits(spec.replica_schema):
        raise _schema_mismatch_error(spec, replica_files.schema)


def add_new_columns(spec: TableSpec, replica: Table, landing: Table) -> None:
    """Add new source columns to both tables. Columns dropped from the source are kept with their values.

    Parquet columns are resolved by name and missing ones read as null, so no files are rewritten.

    Raises:
        UnsupportedTable: If a column's type or name casing has changed, or the replica lacks a key column.
    """
    current_schema = replica.current().rows.schema
    added_fields = [
        field for field in spec.replica_schema if field.name not in current_schema.names
    ]
    merged_schema = StructType([*current_schema, *added_fields])
    has_type_change = any(
        merged_schema[field.name].dataType != field.dataType
        for field in spec.replica_schema
    )
    has_case_conflict = len({name.lower() for name in merged_schema.names}) < len(
        merged_schema
    )
    if (
        has_type_change
        or has_case_conflict
        or exclude_names(spec.keys, *current_schema.names)
    ):
        raise _schema_mismatch_error(spec, current_schema)
    if dropped_cols := exclude_names(current_schema.names, *spec.columns):
        _log.info(
            "%s no longer has %s, which keep their last values", spec.name, dropped_cols
        )
    for table, schema in (
        (landing, landing_schema(merged_schema)),
        (replica, merged_schema),
    ):
        base_version = table.current()
        if base_version.exists and not base_version.rows.fits(schema):
            table.commit(
                base_version, {ROWS: replace(base_version.rows, schema=schema)}
            )


def _schema_mismatch_error(
    spec: TableSpec, current_schema: StructType
) -> UnsupportedTable:
    return UnsupportedTable(
        f"{spec.name} needs a full load: its replica holds {current_schema.simpleString()}, "
        f"but the source has {spec.replica_schema.simpleString()}"
    )
