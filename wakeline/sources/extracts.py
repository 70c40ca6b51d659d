"""Source database backed by a directory of Parquet extracts: tables, change logs, commits and catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.layout import DEFAULT_SCHEMA
from wakeline.operators.catalog import Catalog
from wakeline.sources.source import FrameSource
from wakeline.spec import TableSpec, UnsupportedTable

# System extracts common to every database. Explicit schemas avoid a Spark job to read each Parquet footer.
SYSTEM_SCHEMAS = {
    "commit_times": "start_lsn binary, tran_begin_time timestamp_ntz, tran_end_time timestamp_ntz",
    "catalog_tables": "object_id bigint, schema_name string, table_name string, is_tracked_by_cdc boolean",
    "catalog_columns": (
        "object_id bigint, column_id bigint, column_name string, system_type_id int, user_type_id bigint"
    ),
    "catalog_index_columns": (
        "object_id bigint, index_id bigint, is_primary_key boolean, column_id bigint, key_ordinal int"
    ),
    "catalog_types": "user_type_id bigint, system_type_id int, type_name string",
}


@dataclass(frozen=True)
class Extracts:
    """A ``SourceDatabase`` that reads each extract from the file or directory ``<extract>.parquet`` in ``folder``.

    Attributes:
        name: The database name.
        logs: Maps each replicable table to its change log extract.
        schemas: Explicit schemas by extract name. Other non-system extracts use the schema of their files.
    """

    spark: SparkSession
    name: str
    folder: str
    logs: Mapping[str, str]
    schemas: Mapping[str, str | StructType | None] = field(default_factory=dict)

    def path(self, extract: str) -> str:
        """Return the path of an extract."""
        return f"{self.folder.rstrip('/')}/{extract}.parquet"

    def rows(self, table: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
        """Read an extract. ``schema`` is ignored because extract names are not schema-qualified."""
        read_schema = self.schemas.get(table) or SYSTEM_SCHEMAS.get(table)
        return (
            self.spark.read.schema(read_schema) if read_schema else self.spark.read
        ).parquet(self.path(table))

    def catalog(self) -> Catalog:
        """Build the catalog from its four extracts."""
        return Catalog(
            *(
                self.rows(f"catalog_{view}")
                for view in ("tables", "columns", "index_columns", "types")
            )
        )

    def commits(self) -> DataFrame:
        """Read the commit records extract."""
        return self.rows("commit_times")

    def has_rows(self, table_name: Column) -> Column:
        """Return a predicate matching tables that have an entry in ``logs``."""
        return table_name.isin(list(self.logs))

    def table(self, table: str, schema: str = DEFAULT_SCHEMA) -> FrameSource:
        """Open a table, looking up its columns and primary key in the catalog extracts."""
        return self.open(self.catalog().spec(self.name, table, schema))

    def open(self, spec: TableSpec, schema: str = DEFAULT_SCHEMA) -> FrameSource:
        """Open the table and change log extracts using their current file listings.

        Commit files are listed first so that no commit LSN is newer than the change log or the snapshot.
        """
        if spec.name not in self.logs:
            raise UnsupportedTable(f"{spec.name}: no extract is named as its log")
        commits = self.commits()
        return FrameSource(
            spec, self.rows(spec.name), self.rows(self.logs[spec.name]), commits
        )
