"""Tuning thresholds that control execution strategy without affecting results.

Each is read from the Spark session, so it can be set with ``--conf`` like any other setting.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark configuration setting with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Tables up to this size are rewritten in full. For larger tables, only the affected files are rewritten.
REWRITE_WHOLE_BYTES = Setting("spark.wakeline.rewriteWholeBytes", 1024**3)

# Window partitions with fewer rows than this are never split into chunks across tasks.
CHUNK_ROWS = Setting("spark.wakeline.chunkRows", 20_000)

# Keys with at least this many rows are salted in shuffle joins.
HOT_KEY_ROWS = Setting("spark.wakeline.hotKeyRows", 100_000)

# Maximum number of transaction-key edges that a single task groups in memory.
TASK_LINKS = Setting("spark.wakeline.taskLinks", 1_000_000)

# A stream records each applied batch in a directory, and compacts this many similarly sized directories into one.
APPLIED_FOLDERS = Setting("spark.wakeline.appliedFolders", 8)

# Maximum number of replications or other independent jobs submitted to the cluster concurrently.
PARALLEL_JOBS = Setting("spark.wakeline.parallelJobs", 8)
