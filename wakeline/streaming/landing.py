"""Append each incoming change to the landing table exactly once, building a complete change history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wakeline.functions.names import quote_all
from wakeline.layout import LOG_ORDER, OPERATION
from wakeline.operators.changes import between, to_landing_rows, with_commit_time
from wakeline.spec import TableSpec
from wakeline.streaming.feeds import Lookup, get_lsn_range, unseen
from wakeline.streaming.ledger import Ledger, commit_ledgers
from wakeline.tables.table import ROWS, Table

_POSITION_SCHEMA = StructType().add("start_lsn", "binary").add("seqval", "binary")


def append_changes_to_landing(
    changes: DataFrame, commits: Lookup, landing: Table, spec: TableSpec
) -> DataStreamWriter:
    """Append each change, cast to warehouse types, with its commit time, ``start_lsn`` and ``seqval``.

    The landing table doubles as deduplication state, so duplicates are detected however late they arrive.
    """
    spec.require_mergeable(beside=LOG_ORDER)
    landing.create_if_missing(StructType([*_POSITION_SCHEMA, *spec.landing_schema]))

    def append_batch(batch_df: DataFrame, _: int) -> None:
        base = landing.current()
        lsn_range = get_lsn_range(batch_df)
        if None in lsn_range:
            return
        ledger = Ledger.open(landing, base, ROWS, base.rows.schema)
        seen_df = (
            ledger.reaching(lsn_range)
            .read()
            .selectExpr(*_POSITION_SCHEMA.names, f"int({OPERATION}) AS operation")
        )
        new_df = with_commit_time(
            unseen(batch_df, seen_df, LOG_ORDER, lsn_range),
            between(commits(), *lsn_range),
            batch_df,
        )
        commit_ledgers(
            base,
            ledger.extend(
                landing.stage(
                    to_landing_rows(new_df, spec, keep=_POSITION_SCHEMA.names)
                ),
                lsn_range,
            ),
        )

    return changes.select(
        *LOG_ORDER, *quote_all(spec.columns)
    ).writeStream.foreachBatch(append_batch)
