"""Source catalog reports: column types, primary keys, schemas, replication readiness and type conversion losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.loss import audit_conversion_losses
from wakeline.queries.works import QueryContext

_TYPED_COLUMNS = """(
    SELECT *, CASE WHEN system_type_id IN (34, 165, 173) THEN 'BYTES'
                   WHEN system_type_id = 40 THEN 'DATE'
                   WHEN system_type_id = 41 THEN 'TIME'
                   WHEN system_type_id IN (42, 43, 58, 61) THEN 'DATETIME'
                   WHEN system_type_id IN (48, 52, 56, 127) THEN 'INT64'
                   WHEN system_type_id IN (59, 60, 62, 106, 108, 122) THEN 'FLOAT64'
                   WHEN system_type_id = 104 THEN 'BOOL'
                   WHEN system_type_id IN (35, 36, 98, 99, 167, 175, 189, 231, 239, 240, 241) THEN 'STRING'
              END AS destination_type
    FROM catalog_columns JOIN catalog_types USING (system_type_id, user_type_id))"""

_KEYED_COLUMNS = """(
    SELECT *, (SELECT min(key_ordinal) FROM catalog_index_columns part
               WHERE is_primary_key AND part.object_id = own.object_id AND part.column_id = own.column_id) AS place
    FROM catalog_columns own)"""


def catalog_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source column with its declared type and its warehouse type, which is null if unmapped."""
    return QueryContext(spark, folder).extracts.catalog().column_types()


CATALOG_COLUMN_TYPES_SQL = f"""
SELECT object_id, column_id, schema_name, table_name, column_name, type_name, destination_type
FROM catalog_tables JOIN {_TYPED_COLUMNS} USING (object_id)"""


def catalog_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's primary key columns (used to match changes) and non-key columns (set by updates)."""
    return QueryContext(spark, folder).extracts.catalog().primary_keys()


CATALOG_PRIMARY_KEYS_SQL = f"""
SELECT object_id, schema_name, table_name, count(place) AS key_count,
       coalesce(string_agg('[' || column_name || ']', ', ' ORDER BY place, column_id)
                FILTER (place IS NOT NULL), '') AS key_columns,
       coalesce(string_agg(column_name, ', ' ORDER BY column_id) FILTER (place IS NULL), '') AS value_columns
FROM catalog_tables LEFT JOIN {_KEYED_COLUMNS} USING (object_id) GROUP BY object_id, schema_name, table_name"""


def destination_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema strings used to create each source table's replica and landing table."""
    return QueryContext(spark, folder).extracts.catalog().destination_schemas()


DESTINATION_SCHEMAS_SQL = f"""
SELECT object_id, count(column_id) AS column_count, count(column_id) - count(destination_type) AS unmapped_count,
       if(unmapped_count > 0, NULL,
          coalesce(string_agg(' ' || column_name || ':' || destination_type, ',' ORDER BY column_id), '')
       ) AS replica_schema,
       'cdc_operation:INT64,' || replica_schema || ', change_datetime:DATETIME, normalized_time:DATETIME'
           AS landing_schema
FROM catalog_tables LEFT JOIN {_TYPED_COLUMNS} USING (object_id) GROUP BY object_id"""


def replication_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per source table and problem that could make its replication fail or produce incorrect data."""
    return QueryContext(spark, folder).extracts.catalog().readiness_problems()


REPLICATION_READINESS_SQL = f"""
WITH named AS (
         SELECT *, translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
         FROM {_KEYED_COLUMNS}),
     checks AS (
         SELECT object_id, schema_name, table_name,
                NOT is_tracked_by_cdc AS not_captured,
                schema_name != 'dbo' AS other_schema,
                count(*) OVER (PARTITION BY table_name) > 1 AS name_clash,
                count(place) = 0 AS no_key,
                count(place) > 0 AND count(place) = count(name) AS only_key,
                list(name) FILTER (place IS NOT NULL) != ['id'] AS key_not_id,
                bool_or(name IN ('rn', 'cdc_operation', 'change_datetime', 'normalized_time')) AS reserved_column,
                bool_or(NOT regexp_full_match(name, '[a-z_][a-z0-9_]*')) AS odd_column_name
         FROM catalog_tables LEFT JOIN named USING (object_id)
         GROUP BY object_id, schema_name, table_name, is_tracked_by_cdc)
SELECT object_id, problem, schema_name, table_name
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (object_id, schema_name, table_name)) INTO NAME problem VALUE found)
WHERE found"""


def type_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ``wide_rows`` values that lose precision, fractional seconds or a UTC offset in the warehouse."""
    source = QueryContext(spark, folder).source("wide_rows")
    return audit_conversion_losses(source.snapshot(), source.spec, "id")


TYPE_LOSS_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{loss_type}' AS loss, count({column}) AS filled, count(*) FILTER ({condition}) AS lossy,
               count(DISTINCT id) FILTER ({condition}) AS affected_ids
        FROM wide_rows"""
    for column, loss_type, condition in (
        (
            "amount",
            "digits",
            "length(trim(replace(abs(amount)::VARCHAR, '.', ''), '0')) > 15",
        ),
        ("edited_at", "sub_millisecond", "microsecond(edited_at) % 1000 != 0"),
        ("sent_at", "sub_millisecond", "sent_at[24:27] != '0000'"),
        ("sent_at", "offset", "right(sent_at, 5) != '00:00'"),
        ("slot_time", "sub_microsecond", "right(slot_time, 1) != '0'"),
    )
)
