"""Specification of a replicated table: its columns, warehouse types and primary key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from wakeline.functions.names import exclude_names, quote_all
from wakeline.functions.types import (
    SPARK_TYPE_BY_WAREHOUSE_TYPE,
    cast_to_warehouse_type,
    spark_to_warehouse_type,
)
from wakeline.layout import LANDING_COLUMNS, LOG_ORDER, landing_schema


class UnsupportedTable(ValueError):
    """Raised when a table cannot be replicated in its current state."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and primary key. ``types`` maps column names, in table order, to warehouse types."""

    database: str
    name: str
    types: Mapping[str, str | None]
    keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unmapped = [
            name
            for name, dtype in self.types.items()
            if dtype not in SPARK_TYPE_BY_WAREHOUSE_TYPE
        ]
        if unmapped:
            raise UnsupportedTable(f"{self.name}: no warehouse type for {unmapped}")
        if len({name.lower() for name in self.types}) < len(self.types):
            raise UnsupportedTable(
                f"{self.name}: column names must differ in more than case"
            )
        missing_keys = exclude_names(self.keys, *self.types)
        if missing_keys:
            raise UnsupportedTable(
                f"{self.name}: key columns {missing_keys} are not in the table"
            )

    @classmethod
    def from_schema(
        cls,
        database: str,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        declared: Mapping[str, str] | None = None,
    ) -> TableSpec:
        """Build a spec by inferring warehouse types from a Spark schema.

        ``declared`` overrides types that cannot be inferred, such as a time of day stored as a string.
        """
        declared = declared or {}
        unknown_columns = exclude_names(declared, *schema.names)
        if unknown_columns:
            raise UnsupportedTable(
                f"{name}: types are declared for {unknown_columns}, which are not in the table"
            )
        columns = [
            (
                field.name,
                declared.get(field.name) or spark_to_warehouse_type(field.dataType),
            )
            for field in schema
        ]
        return cls.from_columns(database, name, columns, keys)

    @classmethod
    def from_columns(
        cls,
        database: str,
        name: str,
        columns: Sequence[tuple[str, str | None]],
        keys: Sequence[str] = (),
    ) -> TableSpec:
        """Build a spec from (column name, warehouse type) pairs, as listed in a catalog."""
        if len(dict(columns)) < len(columns):
            raise UnsupportedTable(f"{name}: a column name occurs twice")
        return cls(database, name, dict(columns), tuple(keys))

    @property
    def columns(self) -> list[str]:
        """All column names, in table order."""
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns, which are set on update."""
        return exclude_names(self.types, *self.keys)

    @property
    def replica_schema(self) -> StructType:
        """The Spark schema used to create the replica."""
        return StructType(
            [
                StructField(name, SPARK_TYPE_BY_WAREHOUSE_TYPE[dtype])
                for name, dtype in self.types.items()
            ]
        )

    @property
    def landing_schema(self) -> StructType:
        """The Spark schema used to create the landing table."""
        return landing_schema(self.replica_schema)

    @property
    def merge_obstacle(self) -> str | None:
        """The reason changes cannot be merged (no primary key, or a reserved landing column name), if any."""
        if not self.keys:
            return "changes cannot be merged without a declared key"
        reserved = [name for name in self.types if name.lower() in LANDING_COLUMNS]
        return f"landing tables use the names {reserved}" if reserved else None

    @property
    def log_aliases(self) -> dict[str, str]:
        """Change log aliases for source columns that collide with CDC metadata columns, such as ``operation``."""
        return {
            name: f"__source_{name}" for name in self.types if name.lower() in LOG_ORDER
        }

    def in_log(self, names: Iterable[str]) -> list[str]:
        """Map source column names to their names in change log rows."""
        return [self.log_aliases.get(name, name) for name in names]

    def require_mergeable(self, beside: Sequence[str] = ()) -> None:
        """Raise ``UnsupportedTable`` if ``merge_obstacle`` is set or a column collides with a name in ``beside``."""
        if self.merge_obstacle:
            raise UnsupportedTable(f"{self.name}: {self.merge_obstacle}")
        if reserved := [name for name in self.types if name.lower() in beside]:
            raise UnsupportedTable(
                f"{self.name}: this job stores log columns under the names {reserved}"
            )

    def convert(self, df: DataFrame) -> DataFrame:
        """Cast this table's columns to their warehouse types, leaving other columns unchanged."""
        schema = df.schema
        casts = {
            name: cast_to_warehouse_type(schema[name], dtype)
            for name, dtype in self.types.items()
        }
        return df.withColumns(
            {name: expr for name, expr in casts.items() if expr is not None}
        )

    def replica_rows(self, df: DataFrame) -> DataFrame:
        """Select and cast source columns to match the replica schema."""
        return self.convert(df.select(*quote_all(self.types)))
