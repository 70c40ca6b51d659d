"""Change log queries: LSN ranges, net changes per key, and commit times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from wakeline.functions.lsn import collect_lsn, lsn_literal
from wakeline.functions.names import quoted_col, exclude_names, quote, quote_all
from wakeline.functions.times import truncate_to_millis, time_literal
from wakeline.layout import CHANGED_AT, DELETE, INSERT, LOG_ORDER, MERGED_AT, OPERATION
from wakeline.operators.joins import salted_join
from wakeline.spec import TableSpec


def between(log: DataFrame, from_lsn: bytes | None, to_lsn: bytes | None) -> DataFrame:
    """Filter the log to an inclusive LSN range. The result is empty if either bound is None.

    The bounds are literals, so the predicate is pushed down to the scan and skips the rest of the log.
    """
    return log.where(
        col("start_lsn").between(lsn_literal(from_lsn), lsn_literal(to_lsn))
    )


def filter_outside_lsn_range(
    log: DataFrame, from_lsn: bytes, to_lsn: bytes
) -> DataFrame:
    """Return the rows outside the inclusive LSN range, the complement of ``between``."""
    return log.where(
        ~col("start_lsn").between(lsn_literal(from_lsn), lsn_literal(to_lsn))
    )


def deduplicate_changes(log: DataFrame) -> DataFrame:
    """Drop duplicate changes. Rows at the same log position come from a transaction that was captured twice."""
    return deduplicate_rows(log)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows without altering values. Plain ``distinct`` would normalize -0.0 to 0.0."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    float_keys = {
        f"_compared_{index}": quoted_col(name) for index, name in enumerate(float_cols)
    }
    return (
        df.withColumns(float_keys)
        .dropDuplicates([*exclude_names(df.columns, *float_cols), *float_keys])
        .drop(*float_keys)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns, with nulls sorting lowest.

    Uses an aggregation instead of a window, so even a heavily skewed key shuffles at most one row
    per map task. The remaining columns break ties, which keeps task retries deterministic.
    """
    row = struct(
        *quote_all(order_by), *quote_all(exclude_names(df.columns, *keys, *order_by))
    )
    latest = df.groupBy(*quote_all(keys)).agg(F.max(row).alias("_newest"))
    return latest.selectExpr(
        *(
            quote(name) if name in keys else f"_newest.{quote(name)}"
            for name in df.columns
        )
    )


def net_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, which fully determines the key's final state."""
    return get_latest_per_key(log, keys, LOG_ORDER)


def net_effects(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the net ``effect`` of ``log`` on each key: insert, update, delete or none.

    A key's first change shows whether the row existed before, and its last whether it exists afterwards.
    A row that was inserted and then deleted has no effect, although its net change is a delete.
    """
    position = struct(*LOG_ORDER)
    bounds = log.groupBy(*quote_all(keys)).agg(
        F.min(position).alias("_first"), F.max(position).alias("_last")
    )
    existed = col("_first.operation") != INSERT
    exists = col("_last.operation") != DELETE
    effect = (
        when(existed & exists, "update")
        .when(existed, "delete")
        .when(exists, "insert")
        .otherwise("none")
    )
    return bounds.select(
        *quote_all(keys),
        effect.alias("effect"),
        col("_first.start_lsn").alias("first_lsn"),
        col("_last.start_lsn").alias("last_lsn"),
    )


def with_commit_time(
    changes: DataFrame, commits: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Add the transaction commit time to ``changes``, or null if it is unknown.

    ``commits`` grows with the log, so this is a shuffle join, salted for bulk transactions. If the
    changes were aggregated from a ``log``, skew is detected on that log instead, which is cheaper.
    """
    commit_times = commits.select("start_lsn", col("tran_end_time").alias(CHANGED_AT))
    return salted_join(changes, commit_times, ["start_lsn"], "left", sample_of=log)


def with_known_commit_time(
    changes: DataFrame, commits: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Like ``with_commit_time``, but drop changes with no commit time."""
    return with_commit_time(changes, commits, log).where(col(CHANGED_AT).isNotNull())


def net_changes_with_commit_time(
    log: DataFrame, commits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest change per key with its commit time, which is joined after the aggregation."""
    return with_commit_time(net_changes(log, keys), commits, log)


def to_warehouse_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert log rows to merge input: add the operation, restore source column names and cast to warehouse types."""
    df = changes.withColumn(OPERATION, col("operation").cast("bigint"))
    for name, alias in spec.log_aliases.items():
        df = df.drop(name.lower()).withColumnRenamed(alias, name)
    return spec.convert(df)


def to_landing_rows(
    changes: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert changes with commit times to pending landing rows, preceded by the log columns in ``keep``."""
    timestamps = {
        CHANGED_AT: truncate_to_millis(CHANGED_AT),
        MERGED_AT: time_literal(None),
    }
    return (
        to_warehouse_changes(changes, spec)
        .withColumns(timestamps)
        .select(*keep, *quote_all(spec.landing_schema.names))
    )


def high_water_mark(commits: DataFrame) -> bytes | None:
    """Return the latest committed LSN. Changes above it must wait for a later run."""
    return collect_lsn(commits, F.max("start_lsn"))


def get_lsn_as_of(commits: DataFrame, as_of: datetime) -> bytes | None:
    """Return the latest LSN committed at or before ``as_of``."""
    return high_water_mark(commits.where(col("tran_end_time") <= time_literal(as_of)))


def get_daily_end_lsns(commits: DataFrame, after: bytes) -> dict[date, bytes]:
    """Map each date with a commit above ``after``, in date order, to the latest LSN committed by end of day."""
    new_commits = commits.where(col("start_lsn") > lsn_literal(after)).where(
        "tran_end_time IS NOT NULL"
    )
    max_lsn_by_day = dict(
        sorted(
            new_commits.groupBy(expr("date(tran_end_time)"))
            .agg(F.max("start_lsn"))
            .collect()
        )
    )
    return dict(
        zip(
            max_lsn_by_day,
            accumulate(map(bytes, max_lsn_by_day.values()), max),
            strict=True,
        )
    )


def summarize_log_range(log: DataFrame, watermark: bytes | None) -> DataFrame:
    """Return one row with the log's LSN range, transaction count, and number of transactions above ``watermark``."""
    transactions = log.select("start_lsn").distinct()
    return transactions.agg(
        F.min("start_lsn").alias("low_lsn"),
        F.max("start_lsn").alias("high_lsn"),
        count("*").alias("transactions"),
        count_if(col("start_lsn") > lsn_literal(watermark)).alias("beyond_mark"),
    )
