"""Table metadata from a source database's catalog: types, primary keys, schemas and readiness checks."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
)

from wakeline.functions.types import code_to_warehouse_type
from wakeline.layout import (
    CHANGED_AT,
    DEFAULT_SCHEMA,
    LANDING_COLUMNS,
    MERGED_AT,
    OPERATION,
)
from wakeline.operators.joins import join_aggregate
from wakeline.operators.problems import explode_problems
from wakeline.spec import TableSpec, UnsupportedTable

# Column names reserved by hand-written merge statements: the row number and the landing columns.
RESERVED_NAMES = ("rn", *LANDING_COLUMNS)


@dataclass(frozen=True)
class Catalog:
    """The catalog views of one database, held as DataFrames to scale to the number of tables in a fleet."""

    tables: DataFrame
    columns: DataFrame
    index_columns: DataFrame
    types: DataFrame

    def typed_columns(self) -> DataFrame:
        """Return the columns whose declared type is known, with the type name and mapped warehouse type."""
        declared = self.columns.join(self.types, ["system_type_id", "user_type_id"])
        return declared.withColumn(
            "destination_type", code_to_warehouse_type("system_type_id")
        )

    def keyed_columns(self) -> DataFrame:
        """Return all columns with their primary key position, ``key_ordinal``, which is null for non-key columns."""
        key_columns = self.index_columns.where("is_primary_key")
        key_ordinals = key_columns.groupBy("object_id", "column_id").agg(
            F.min("key_ordinal").alias("key_ordinal")
        )
        return self.columns.join(key_ordinals, ["object_id", "column_id"], "left")

    def column_types(self) -> DataFrame:
        """Return each typed column with its schema and table name."""
        table_columns = self.typed_columns().join(self.tables, "object_id")
        return table_columns.select(
            "object_id",
            "column_id",
            "schema_name",
            "table_name",
            "column_name",
            "type_name",
            "destination_type",
        )

    def primary_keys(self) -> DataFrame:
        """Return each table's merge keys and the non-key columns that an update sets."""
        columns = self.keyed_columns()
        column_lists = columns.groupBy("object_id").agg(
            expr("count(key_ordinal) AS key_count"),
            expr(
                f"{_ordered_column_names_sql('key_ordinal, column_id', 'key_ordinal IS NOT NULL')} AS keys"
            ),
            expr(
                f"{_ordered_column_names_sql('column_id', 'key_ordinal IS NULL')} AS others"
            ),
        )
        return self.tables.join(column_lists, "object_id", "left").selectExpr(
            "object_id",
            "schema_name",
            "table_name",
            "coalesce(key_count, 0) AS key_count",
            "concat_ws(', ', transform(keys, name -> '[' || name || ']')) AS key_columns",
            "concat_ws(', ', others) AS value_columns",
        )

    def destination_schemas(self) -> DataFrame:
        """Return the ``name:TYPE`` schema strings for each table's replica and landing table.

        Both are null if a column has no warehouse type, since omitting the column would lose data.
        """
        fields = self.typed_columns().withColumn(
            "column_name", expr("' ' || column_name || ':' || destination_type")
        )
        field_lists = fields.groupBy("object_id").agg(
            expr("count(*) AS column_count"),
            expr("count_if(destination_type IS NULL) AS unmapped_count"),
            expr(f"{_ordered_column_names_sql('column_id')} AS fields"),
        )
        schemas = self.tables.join(field_lists, "object_id", "left").selectExpr(
            "object_id",
            "coalesce(column_count, 0) AS column_count",
            "coalesce(unmapped_count, 0) AS unmapped_count",
            "if(unmapped_count > 0, NULL, concat_ws(',', fields)) AS replica_schema",
        )
        prefix = f"{OPERATION}:INT64,"
        suffix = f", {CHANGED_AT}:DATETIME, {MERGED_AT}:DATETIME"
        return schemas.withColumn(
            "landing_schema", concat(lit(prefix), "replica_schema", lit(suffix))
        )

    def readiness_problems(self) -> DataFrame:
        """Return one row per table and problem that would break a simple replication job or its SQL."""
        columns = self.keyed_columns()
        name = col("column_name")
        per_table = columns.groupBy("object_id").agg(
            count("*").alias("column_count"),
            count("key_ordinal").alias("key_count"),
            bool_or(isnotnull("key_ordinal") & name.rlike(r"(?i)\Aid\z")).alias(
                "id_in_key"
            ),
            bool_or(name.rlike(rf"(?i)\A({'|'.join(RESERVED_NAMES)})\z")).alias(
                "reserved"
            ),
            bool_or(~name.rlike(r"\A[A-Za-z_][A-Za-z0-9_]*\z")).alias("odd"),
        )
        name_counts = self.tables.groupBy("table_name").agg(
            count("*").alias("namesakes")
        )
        table_stats = join_aggregate(self.tables, name_counts, ["table_name"]).join(
            per_table, "object_id", "left"
        )
        checks = {
            "not_captured": expr("NOT is_tracked_by_cdc"),
            "other_schema": col("schema_name") != DEFAULT_SCHEMA,
            "name_clash": expr("namesakes > 1"),
            "no_key": expr("coalesce(key_count, 0) = 0"),
            "only_key": expr("key_count = column_count"),
            "key_not_id": expr("key_count > 1 OR (key_count = 1 AND NOT id_in_key)"),
            "reserved_column": col("reserved"),
            "odd_column_name": col("odd"),
        }
        problems = explode_problems(
            table_stats, ["object_id", "schema_name", "table_name"], checks
        )
        return problems.select("object_id", "problem", "schema_name", "table_name")

    def table_layouts(self) -> DataFrame:
        """Return the metadata needed for replication, one row per table name.

        The control table does not specify a schema, so a name resolves to the table in the default schema, or
        else to the only table with that name; ``ambiguous`` flags names where neither applies. Types are
        mapped from the base type only, so a column with an unlisted alias type is never dropped.
        """
        columns = self.keyed_columns().withColumn(
            "kind", code_to_warehouse_type("system_type_id")
        )
        layouts = columns.groupBy("object_id").agg(
            expr(
                "sort_array(collect_list(struct(column_id, column_name, kind))) AS columns"
            ),
            expr(
                f"{_ordered_column_names_sql('key_ordinal, column_id', 'key_ordinal IS NOT NULL')} AS keys"
            ),
        )
        in_default_schema = col("schema_name") == DEFAULT_SCHEMA
        candidate = struct(
            in_default_schema.alias("in_default"),
            "object_id",
            "schema_name",
            "is_tracked_by_cdc",
        )
        per_name = self.tables.groupBy("table_name").agg(
            F.max(candidate).alias("chosen"),
            count("*").alias("namesakes"),
            count_if(in_default_schema).alias("defaults"),
        )
        resolved = per_name.selectExpr(
            "table_name", "chosen.*", "namesakes > 1 AND defaults != 1 AS ambiguous"
        )
        return resolved.join(layouts, "object_id", "left")

    def spec(
        self, database: str, table: str, schema: str = DEFAULT_SCHEMA
    ) -> TableSpec:
        """Return the columns and primary key of one table as a ``TableSpec``."""
        matching_tables = self.tables.where(
            (col("table_name") == table) & (col("schema_name") == schema)
        )
        layout = (
            replace(self, tables=matching_tables)
            .table_layouts()
            .where("columns IS NOT NULL")
            .first()
        )
        if layout is None:
            raise UnsupportedTable(
                f"{schema}.{table} is not in the catalog of {database}"
            )
        return table_spec_from_layout(database, layout)


def table_spec_from_layout(database: str, layout: Row) -> TableSpec:
    """Build a ``TableSpec`` from a row of ``Catalog.table_layouts``."""
    columns = [(column.column_name, column.kind) for column in layout.columns]
    return TableSpec.from_columns(database, layout.table_name, columns, layout["keys"])


def _ordered_column_names_sql(order_by: str, where: str = "true") -> str:
    """Build a SQL aggregate listing a table's column names in order. The database's column limit bounds its size."""
    return f"sort_array(collect_list(struct({order_by}, column_name)) FILTER (WHERE {where})).column_name"
