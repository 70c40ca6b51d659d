"""Streaming aggregations of change events, by hour and by transaction.

Both jobs track the log positions they have already counted, so redelivered changes are not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.times import truncate_to_hour
from wakeline.layout import DELETE, INSERT, LOG_ORDER, UPDATE
from wakeline.operators.changes import between, filter_outside_lsn_range
from wakeline.operators.joins import lookup_by_unique_keys
from wakeline.runtime import union_all
from wakeline.streaming.feeds import Lookup, get_lsn_range, unseen
from wakeline.streaming.ledger import Ledger, commit_ledgers
from wakeline.tables.table import ROWS, Table

# Table parts that store state: log positions already counted, and transactions missing their commit record or changes.
COUNTED = "counted"
WAITING = "waiting"

_COUNTS = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}

_HOURS_SCHEMA = (
    "hour_start timestamp_ntz, inserts bigint, updates bigint, deletes bigint"
)
_TRANSACTION_TOTALS_SCHEMA = """start_lsn binary, committed_at timestamp_ntz, changes bigint, deletes bigint,
                          committed boolean, last_seqval binary"""


def count_by_hour(
    changes_df: DataFrame, load_commits: Lookup, counts_table: Table
) -> DataStreamWriter:
    """Maintain insert, update and delete counts per commit hour. Changes with no commit time go under a null hour."""
    counts_table.create_if_missing(_HOURS_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        base = counts_table.current()
        lsn_range = get_lsn_range(batch_df)
        if None in lsn_range:
            return
        counted = Ledger.open(counts_table, base, COUNTED, batch_df.schema)
        new_files = counts_table.stage(
            unseen(batch_df, counted.reaching(lsn_range).read(), LOG_ORDER, lsn_range)
        )
        count_exprs = (
            count_if(col("operation") == code).alias(name)
            for name, code in _COUNTS.items()
        )
        transactions_df = new_files.read().groupBy("start_lsn").agg(*count_exprs)
        timestamped_df = transactions_df.join(
            between(load_commits(), *lsn_range), "start_lsn", "left"
        )
        increments_df = timestamped_df.select(
            truncate_to_hour("tran_end_time").alias("hour_start"), *_COUNTS
        )
        combined_df = increments_df.union(base.rows.read())
        totals_df = combined_df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )
        commit_ledgers(
            base,
            counted.extend(new_files, lsn_range),
            rows=counts_table.stage(totals_df),
        )

    return changes_df.select(*LOG_ORDER).writeStream.foreachBatch(process_batch)


def aggregate_transactions(
    changes_df: DataFrame, commits_df: DataFrame, totals_table: Table
) -> DataStreamWriter:
    """Maintain one row of totals for each transaction that has both changes and a commit record.

    The two streams are unioned and aggregated rather than joined: a commit record is one more input to
    its transaction's aggregate. No watermark is needed, so either side can arrive arbitrarily late.
    """
    totals_table.create_if_missing(_TRANSACTION_TOTALS_SCHEMA)
    commit_records_df = commits_df.selectExpr(
        "start_lsn", "tran_end_time AS committed_at", "true AS committed"
    )
    events_df = union_all([changes_df.select(*LOG_ORDER), commit_records_df])
    return events_df.writeStream.foreachBatch(
        lambda batch_df, _: _update_transaction_totals(batch_df, totals_table)
    )


def _update_transaction_totals(batch_df: DataFrame, table: Table) -> None:
    """Merge a micro-batch of changes and commit records, re-aggregating only the totals within its LSN range."""
    base = table.current()
    lsn_range = get_lsn_range(batch_df)
    if None in lsn_range:
        return
    changes_df = batch_df.where("committed IS NULL").select(*LOG_ORDER)
    counted = Ledger.open(table, base, COUNTED, changes_df.schema)
    new_files = table.stage(
        unseen(changes_df, counted.reaching(lsn_range).read(), LOG_ORDER, lsn_range)
    )
    updates_df = _contributions(new_files.read(), batch_df.where("committed"))

    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup_by_unique_keys(
            between(df, *lsn_range),
            updates_df.select("start_lsn").distinct(),
            ["start_lsn"],
        )

    stale_complete, complete = Ledger.open(
        table, base, ROWS, updates_df.schema
    ).take_out(lsn_range, filter_affected)
    stale_waiting, waiting = Ledger.open(
        table, base, WAITING, updates_df.schema
    ).take_out(lsn_range, filter_affected)
    stored_df = (stale_complete + stale_waiting).read()
    totals_df = _add_up(
        updates_df.unionByName(between(stored_df, *lsn_range))
    ).unionByName(filter_outside_lsn_range(stored_df, *lsn_range))
    complete_files, waiting_files = table.stage_apart(
        totals_df, expr("committed AND changes > 0")
    )
    ledger_updates = (
        (complete, complete_files),
        (waiting, waiting_files),
        (counted, new_files),
    )
    commit_ledgers(
        base, *(ledger.extend(files, lsn_range) for ledger, files in ledger_updates)
    )


def _contributions(changes_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    commit_rows_df = commits_df.selectExpr(
        "start_lsn", "committed_at", "0L AS changes", "0L AS deletes", "committed"
    )
    change_rows_df = changes_df.selectExpr(
        "start_lsn",
        "1L AS changes",
        f"bigint(operation = {DELETE}) AS deletes",
        "false AS committed",
        "seqval AS last_seqval",
    )
    return union_all([commit_rows_df, change_rows_df])


def _add_up(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy("start_lsn").agg(
        expr("max(committed_at) AS committed_at"),
        expr("sum(changes) AS changes"),
        expr("sum(deletes) AS deletes"),
        expr("bool_or(committed) AS committed"),
        expr("max(last_seqval) AS last_seqval"),
    )
