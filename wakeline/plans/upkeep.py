"""Maintenance jobs that clean up and compact change logs, landing tables and replicas between runs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from wakeline.functions.lsn import MIN_LSN, MAX_LSN, lsn_literal
from wakeline.functions.names import quote_all
from wakeline.operators.changes import between, deduplicate_changes
from wakeline.operators.joins import drop_keys, lookup_by_keys
from wakeline.operators.landing import compact, find_suspect_keys, pending
from wakeline.runtime import materialize, run_concurrently
from wakeline.tables.landing import LandingTable, Rewrite
from wakeline.tables.table import ROWS, Table, TableVersion


class LogTrimResult(NamedTuple):
    """Counts of expired, duplicate and retained rows from trimming a log."""

    expired_rows: int
    repeated_rows: int
    kept_rows: int


def trim_log(log_df: DataFrame, from_lsn: bytes | None, target: Table) -> LogTrimResult:
    """Write the deduplicated changes at or after ``from_lsn`` to ``target``. If the LSN is None, no rows expire."""
    retained_df = between(log_df, from_lsn or MIN_LSN, MAX_LSN)
    write_metrics = Observation()
    counts_df = log_df.agg(
        count("*"), count_if(col("start_lsn") < lsn_literal(from_lsn))
    )
    [(total_count, expired_count)], _ = run_concurrently(
        log_df.sparkSession,
        counts_df.collect,
        lambda: target.overwrite(
            deduplicate_changes(retained_df).observe(
                write_metrics, count("*").alias("rows")
            )
        ),
    )
    written_count = write_metrics.get["rows"]
    return LogTrimResult(
        expired_count, total_count - expired_count - written_count, written_count
    )


def compact_landing(landing: LandingTable, keys: Sequence[str]) -> TableVersion:
    """Compact the landing table without changing the result of the next merge. Concurrent appends are safe."""
    current_files = landing.current().rows
    pending_df, merged_df = compact(current_files.read(), keys)
    staged_files = run_concurrently(
        landing.spark,
        lambda: landing.stage(merged_df),
        lambda: landing.stage(pending_df),
    )
    return landing.publish(Rewrite(current_files, *staged_files))


def quarantine_suspect_keys(
    landing_df: DataFrame, keys: Sequence[str], quarantine: Table, batch: Table
) -> DataFrame:
    """Split the pending rows by key into a ``quarantine`` table and a ``batch`` table that is safe to merge.

    Returns the quarantined keys with their validation failures. All rows for a key go to the same table,
    since merging only its valid rows could write a stale value.
    """
    pending_df = pending(landing_df)
    suspect_keys_df = materialize(find_suspect_keys(pending_df, keys), "doubtful-keys")
    run_concurrently(
        landing_df.sparkSession,
        lambda: quarantine.overwrite(lookup_by_keys(pending_df, suspect_keys_df, keys)),
        lambda: batch.overwrite(drop_keys(pending_df, suspect_keys_df, keys)),
    )
    return suspect_keys_df


def cluster_by_key(table: Table, keys: Sequence[str]) -> TableVersion:
    """Rewrite a table as evenly sized files, range-partitioned and sorted by key.

    Merges scatter keys across files and leave small files. After clustering, changes to adjacent keys,
    such as the newest ones, again touch only a few files.
    """
    base = table.current()
    sort_columns = quote_all(keys)
    clustered_df = (
        base.rows.read()
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    return table.commit(base, {ROWS: table.stage(clustered_df)})
