"""Catalog views that let other tools query the latest version of a table."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable

from wakeline.functions.names import quote, sql_string_literal
from wakeline.runtime import new_scratch_path
from wakeline.tables.fileset import FileSet

# The database for the external tables that back the views.
FILES_DATABASE = "wakeline_files"

_FILE_SYSTEM_PATTERN = re.compile(r"([^:/]+:(?://[^/]*)?)/(.*)", re.DOTALL)


def create_or_replace_view(view_name: str, files: FileSet) -> None:
    """Atomically point ``view_name`` (``database.view``) in the session catalog at exactly these files.

    A view cannot declare a schema for files, so it selects from external tables that do. These are replaced
    along with the view. The view is read-only, and running queries keep reading the files they started with.
    """
    spark = files.spark
    prefix = f"t{_digest(view_name.lower())}_"
    for database in (FILES_DATABASE, view_name.partition(".")[0]):
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(new_scratch_path(spark, 'database'))}"
            )
    schema_ddl = files.schema.toNullable().toDDL()
    tables = {
        prefix + _digest(schema_ddl + location): location
        for location in _build_glob_patterns(files.paths)
    }
    for table, location in tables.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {FILES_DATABASE}.{table} ({schema_ddl}) "
            f"USING parquet LOCATION {sql_string_literal(location)}"
        )
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        for field in files.schema
    )
    selects = [f"SELECT * FROM {FILES_DATABASE}.{table}" for table in tables] or [
        f"SELECT {nulls} WHERE false"
    ]
    # CREATE OR REPLACE is not atomic: it drops the view first, leaving it briefly unavailable.
    command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    spark.sql(f"{command} VIEW {view_name} AS {' UNION ALL '.join(selects)}")
    for existing_table in spark.sql(
        f"SHOW TABLES IN {FILES_DATABASE} LIKE '{prefix}*'"
    ).collect():
        if existing_table.tableName not in tables:
            spark.sql(
                f"DROP TABLE IF EXISTS {FILES_DATABASE}.{existing_table.tableName}"
            )


def _build_glob_patterns(paths: Iterable[str]) -> list[str]:
    """Return one glob pattern per file system. Together, the patterns match exactly ``paths``."""
    paths_by_fs = defaultdict(list)
    for path in paths:
        fs_uri, relative_path = _FILE_SYSTEM_PATTERN.fullmatch(path).groups()
        paths_by_fs[fs_uri].append(re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", relative_path))
    return [
        f"{fs_uri}/{{{','.join(escaped_paths)}}}"
        for fs_uri, escaped_paths in paths_by_fs.items()
    ]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
