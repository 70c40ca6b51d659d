"""Aggregates over a replica, maintained incrementally from each run's changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wakeline.functions.lsn import format_lsn, parse_lsn
from wakeline.functions.names import quoted_col, exclude_names, quote_all
from wakeline.layout import DELETE, OPERATION
from wakeline.operators.joins import lookup_by_keys
from wakeline.plans.merging import stage_merge
from wakeline.plans.roll_forward import read_latest_changes
from wakeline.runtime import materialized, run_concurrently, union_all
from wakeline.sources.source import Source, require_max_lsn, require_lsn_retained
from wakeline.tables.table import ROWS, Table, TableVersion

# The aggregates are stored as a part of the replica table, so both are committed atomically.
SUMMARY = "summary"


@dataclass(frozen=True)
class Summary:
    """Row counts and sums of ``measures``, grouped by the named expressions in ``groups``.

    Sums are maintained by adding and subtracting deltas, so measures should be integers or decimals.
    """

    groups: Mapping[str, Column]
    measures: Sequence[str]

    def start(self, source: Source, replica: Table, lsn: bytes | None) -> TableVersion:
        """Write a snapshot and its aggregates. The next sync replays changes starting from ``lsn``."""
        replica_files = replica.stage(source.spec.replica_rows(source.snapshot()))
        summary_files = replica.stage(
            self._add_up(self._contributions(replica_files.read(), 1))
        )
        return replica.commit(
            replica.current(),
            {ROWS: replica_files, SUMMARY: summary_files},
            lsn=format_lsn(lsn),
        )

    def sync(
        self, source: Source, replica: Table, refuse_expired: bool = True
    ) -> TableVersion:
        """Merge changes since the stored LSN, subtracting old rows from the aggregates and adding new ones."""
        base = replica.current()
        keys = source.spec.keys
        to_lsn = require_max_lsn(source)
        from_lsn = parse_lsn(base.properties["lsn"])
        if refuse_expired:
            require_lsn_retained(source, from_lsn)
        with materialized(read_latest_changes(source, from_lsn, to_lsn)) as changes_df:
            retractions_df = self._contributions(
                lookup_by_keys(base.rows.read(), changes_df, keys), -1
            )
            additions_df = self._contributions(
                changes_df.where(col(OPERATION) != DELETE), 1
            )
            replica_files, summary_files = run_concurrently(
                replica.spark,
                lambda: stage_merge(replica, base.rows, changes_df, keys),
                lambda: replica.stage(
                    self._add_up(
                        union_all(
                            [base.parts[SUMMARY].read(), retractions_df, additions_df]
                        )
                    )
                ),
            )
        return replica.commit(
            base,
            {ROWS: replica_files, SUMMARY: summary_files},
            lsn=format_lsn(max(to_lsn, from_lsn)),
        )

    def read(self, version: TableVersion) -> DataFrame:
        """Return each group's ``row_count`` and a ``total_`` column per measure, null if all its values are null."""
        total_columns = (
            when(
                quoted_col(f"count_{measure}") > 0, quoted_col(f"total_{measure}")
            ).alias(f"total_{measure}")
            for measure in self.measures
        )
        return (
            version.parts[SUMMARY]
            .read()
            .select(*quote_all(self.groups), "row_count", *total_columns)
        )

    def _contributions(self, df: DataFrame, sign: int) -> DataFrame:
        columns = {**self.groups, "row_count": lit(sign)}
        for measure in self.measures:
            columns[f"total_{measure}"] = (
                quoted_col(measure) if sign > 0 else -quoted_col(measure)
            )
            columns[f"count_{measure}"] = (
                quoted_col(measure).isNotNull().cast("int") * sign
            )
        return df.select(*(column.alias(name) for name, column in columns.items()))

    def _add_up(self, deltas_df: DataFrame) -> DataFrame:
        sum_columns = (
            F.sum(quoted_col(name)).alias(name)
            for name in exclude_names(deltas_df.columns, *self.groups)
        )
        return (
            deltas_df.groupBy(*quote_all(self.groups))
            .agg(*sum_columns)
            .where("row_count > 0")
        )
