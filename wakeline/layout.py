"""Column names, codes and schemas shared by change logs, landing tables and the control table."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# CDC operation codes. Sources omit the before image of an update.
DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
UPDATE = 4

# Change log sort key. The operation breaks ties, so an insert sorts after a delete with the same LSN and seqval.
LOG_ORDER = ("start_lsn", "seqval", "operation")

# Prefix that distinguishes CDC metadata columns from source table columns.
CAPTURE_PREFIX = "__$"

# Metadata columns that a landing table adds to the source columns, and the suffix it adds to the replica name.
OPERATION = "cdc_operation"
CHANGED_AT = "change_datetime"
MERGED_AT = "normalized_time"
LANDING_COLUMNS = (OPERATION, CHANGED_AT, MERGED_AT)
LANDING_SUFFIX = "_changes"

# Default database schema for source tables.
DEFAULT_SCHEMA = "dbo"

# Composite key that identifies a replication in the control table.
REPLICATION_KEY = ("database_name", "table_name", "destination")

CONTROL_SCHEMA = StructType(
    [
        StructField("database_name", StringType()),
        StructField("table_name", StringType()),
        StructField("last_lsn_synced", BinaryType()),
        StructField("destination", StringType()),
        StructField("active", IntegerType()),
        StructField("last_sync_start", TimestampNTZType()),
        StructField("last_sync_end", TimestampNTZType()),
    ]
)


def landing_schema(replica_schema: StructType) -> StructType:
    """Build a landing table schema by adding the CDC metadata columns to ``replica_schema``."""
    return StructType(
        [
            StructField(OPERATION, LongType()),
            *replica_schema.fields,
            StructField(CHANGED_AT, TimestampNTZType()),
            StructField(MERGED_AT, TimestampNTZType()),
        ]
    )
