"""Read change files as a stream and deduplicate redelivered changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wakeline.operators.changes import between, deduplicate_changes
from wakeline.operators.joins import without_keys

LsnRange = tuple[bytes | None, bytes | None]

# Arrival order column: a struct of the source ``file`` and the ``row`` index within it.
ARRIVAL = "arrival_"

# Loads a lookup table. Called for each micro-batch so the stream sees the table's current state.
Lookup = Callable[[], DataFrame]


def read_change_files(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def with_arrival_order(df: DataFrame, by_name: bool = False) -> DataFrame:
    """Add ``ARRIVAL`` to a direct Parquet read. Files sort by modification time, or by path alone if ``by_name``."""
    if ARRIVAL in df.columns:
        return df
    file_order = (
        "_metadata.file_path"
        if by_name
        else "struct(_metadata.file_modification_time, _metadata.file_path)"
    )
    return df.withColumn(
        ARRIVAL, expr(f"struct({file_order} AS file, _metadata.row_index AS row)")
    )


def get_lsn_range(batch_df: DataFrame) -> LsnRange:
    """Return the batch's minimum and maximum LSN, used to filter lookups and avoid scanning the full history."""
    return tuple(batch_df.agg(F.min("start_lsn"), F.max("start_lsn")).first())


def unseen(
    batch_df: DataFrame,
    seen_df: DataFrame,
    join_keys: Sequence[str],
    lsn_range: LsnRange,
) -> DataFrame:
    """Deduplicate ``batch_df`` and drop changes that match ``seen_df`` on ``join_keys``."""
    return without_keys(
        deduplicate_changes(batch_df), between(seen_df, *lsn_range), join_keys
    )
