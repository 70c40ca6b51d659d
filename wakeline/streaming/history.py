"""Maintain an SCD Type 2 version history from a change stream, including late-arriving changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.lsn import lsn_literal
from wakeline.functions.names import quote_all
from wakeline.layout import DELETE, LOG_ORDER
from wakeline.operators.history import starts_version
from wakeline.operators.joins import join_aggregate
from wakeline.operators.sequence import ScanSpec, scan_by_key
from wakeline.tables.table import ROWS, Table

# Table part that stores delete tombstones. They are not versions, but may be needed to close a late-arriving one.
DELETES = "deletes"


def maintain_history(
    changes: DataFrame,
    history: Table,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataStreamWriter:
    """Store each insert and update with its ``version`` number and ``to_lsn``, the LSN of the key's next change."""
    selected_df = changes.select(
        *quote_all(keys), *LOG_ORDER, *quote_all(value_columns)
    )
    unnumbered_df = selected_df.withColumns(
        {"version": starts_version(), "to_lsn": lsn_literal(None)}
    )
    history.create_if_missing(unnumbered_df.schema)
    return unnumbered_df.writeStream.foreachBatch(
        lambda batch_df, _: _merge_into_history(batch_df, history, keys)
    )


def _merge_into_history(
    batch_df: DataFrame, history: Table, keys: Sequence[str]
) -> None:
    """Merge a batch into the history, renumbering each key only from its earliest new change onward.

    Cost depends on a key's new changes rather than its history length, unless they arrive very late. Open
    versions are stored separately, so files of closed versions are only rewritten for late changes.
    """
    base = history.current()
    min_lsn_by_key = batch_df.groupBy(*quote_all(keys)).agg(
        F.min("start_lsn").alias("_since")
    )
    is_affected = expr("_since IS NOT NULL AND (to_lsn IS NULL OR to_lsn >= _since)")

    def filter_affected(df: DataFrame) -> DataFrame:
        return join_aggregate(df, min_lsn_by_key, keys).where(is_affected)

    affected_versions, unchanged_versions = base.rows.split(filter_affected)
    affected_deletes, unchanged_deletes = history.part(
        base, DELETES, batch_df.schema
    ).split(filter_affected)
    existing_df = (affected_versions + affected_deletes).read()
    joined_df = join_aggregate(existing_df, min_lsn_by_key, keys, "left")

    # The one affected row that precedes all new changes keeps its version number, seeding the running sum.
    increment = when(col("start_lsn") < col("_since"), col("version")).otherwise(
        starts_version()
    )
    affected_df = (
        joined_df.where(is_affected)
        .withColumn("version", increment)
        .drop("_since")
        .unionByName(batch_df)
    )
    renumbered_df = _renumber_versions(
        affected_df, keys, sample_of=existing_df.unionByName(batch_df)
    )

    merged_df = joined_df.where(~is_affected).drop("_since").unionByName(renumbered_df)
    new_deletes, new_versions = history.stage_apart(
        merged_df, col("operation") == DELETE, volatile=isnull("to_lsn")
    )
    history.commit(
        base,
        {
            ROWS: unchanged_versions + new_versions,
            DELETES: unchanged_deletes + new_deletes,
        },
    )


def _renumber_versions(
    df: DataFrame, keys: Sequence[str], sample_of: DataFrame
) -> DataFrame:
    """Replace ``version`` increments with their running sum per key and set ``to_lsn`` to the next change's LSN."""
    scan = ScanSpec(
        LOG_ORDER,
        following={"_to_lsn": col("start_lsn")},
        running={"_version": col("version")},
        drop_copies=True,
    )
    scanned_df = scan_by_key(df.drop("to_lsn"), keys, scan, sample_of)
    return scanned_df.drop("version").withColumnsRenamed(
        {"_version": "version", "_to_lsn": "to_lsn"}
    )
