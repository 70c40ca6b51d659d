"""Reconcile a replica with its source.

The tables are unioned and aggregated instead of joined. Partial aggregation reduces each key to one row before
the shuffle, however many duplicates the replica has, and values are compared directly rather than by hash.
Both sides must use warehouse types, and keys must be unique in the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.names import quoted_col, exclude_names, quote, quote_all
from wakeline.functions.times import time_literal
from wakeline.layout import CHANGED_AT, DELETE, INSERT, MERGED_AT, OPERATION, UPDATE
from wakeline.runtime import union_all

# Oversample in the approximate pre-filter so that enough keys remain for the requested sample size.
_OVERSAMPLING_FACTOR = 1.1


def compare_keys(
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    flag_dfs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Compare the tables, returning one row per key found in either.

    ``source_row`` holds the source's values or is null, ``replica_count`` counts the replica's rows
    and ``same_values`` is true if the key is in both tables and all replica rows equal the source row.
    Each entry of ``flag_dfs`` adds a boolean column of that name, true if its DataFrame contains the key.
    """
    flag_dfs = flag_dfs or {}
    key_cols = quote_all(keys)
    row = _non_key_struct(source, keys)
    inputs = [
        source.select(*key_cols, row.alias("_source")),
        replica.select(*key_cols, row.alias("_replica")),
    ]
    inputs += [
        df.select(*key_cols, lit(True).alias(flag)) for flag, df in flag_dfs.items()
    ]
    combined = union_all(inputs)
    per_key = combined.groupBy(*key_cols).agg(
        expr("max(_source) AS source_row"),
        expr("count(_replica) AS replica_count"),
        expr(
            "coalesce(min(_replica) = max(_source) AND max(_replica) = max(_source), false) AS same_values"
        ),
        *((count(flag) > 0).alias(flag) for flag in flag_dfs),
    )
    return per_key.where("source_row IS NOT NULL OR replica_count > 0")


def build_repair_changes(
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    read_at: datetime,
    mend_copies: bool = False,
) -> DataFrame:
    """Build the pending landing rows that bring the replica in sync with the source.

    Rows are timestamped ``read_at``, when the source was read, so that no older pending row takes precedence.
    With ``mend_copies``, a key that is duplicated in the replica gets an update even if its values match.
    """
    operation = (
        when(col("replica_count") == 0, INSERT)
        .when(isnull("source_row"), DELETE)
        .otherwise(UPDATE)
    )
    needs_dedup = lit(mend_copies) & (col("replica_count") > 1)
    mismatches = compare_keys(source, replica, keys).where(
        ~col("same_values") | needs_dedup
    )
    return mismatches.select(
        operation.cast("bigint").alias(OPERATION),
        *(
            quote(name) if name in keys else f"source_row.{quote(name)}"
            for name in source.columns
        ),
        time_literal(read_at).alias(CHANGED_AT),
        time_literal(None).alias(MERGED_AT),
    )


def reconcile(
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    unread: DataFrame,
    pending: DataFrame,
) -> DataFrame:
    """Return the mismatched keys with the type of difference and whether the next run will process them.

    A difference with no ``unread`` or ``pending`` change is drift and will not resolve on its own.
    """
    compared = compare_keys(
        source, replica, keys, {"_unread": unread, "_pending": pending}
    )
    return compared.where("replica_count != 1 OR NOT same_values").selectExpr(
        *quote_all(keys),
        """CASE WHEN replica_count = 0 THEN 'missing'
                WHEN source_row IS NULL THEN 'extra'
                WHEN replica_count > 1 THEN 'repeated'
                ELSE 'changed' END AS difference""",
        "replica_count",
        "CASE WHEN _unread THEN 'unread' WHEN _pending THEN 'pending' ELSE 'drift' END AS cause",
    )


def compare_blocks(
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    in_flight: DataFrame,
    block_size: int,
) -> DataFrame:
    """Check whether the tables match in each range of the first key column, excluding ``in_flight`` keys."""
    stable_keys = compare_keys(source, replica, keys, {"_in_flight": in_flight}).where(
        "NOT _in_flight"
    )
    block_start = quoted_col(keys[0]) - pmod(quoted_col(keys[0]), lit(block_size))
    return stable_keys.groupBy(block_start.alias("block_start")).agg(
        expr("count(source_row) AS source_count"),
        expr("sum(replica_count) AS replica_count"),
        expr("bool_and(replica_count = 1 AND same_values) AS same"),
    )


def summarize_replica_duplicates(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the replica's duplicate keys with counts of distinct versions and of rows that match the source."""
    columns = quote_all(source.columns)
    combined = replica.selectExpr(*columns, "false AS _in_source").union(
        source.selectExpr(*columns, "true")
    )
    versions = combined.groupBy(*columns).agg(
        expr("count_if(NOT _in_source) AS _copies"),
        expr("bool_or(_in_source) AS _in_source"),
    )
    per_key = versions.groupBy(*quote_all(keys)).agg(
        expr("sum(_copies) AS copies"),
        expr("count_if(_copies > 0) AS versions"),
        expr("bool_or(_in_source) AS in_source"),
        expr("sum(if(_in_source, _copies, 0)) AS matching_copies"),
    )
    return per_key.where("copies > 1")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return (
        df.groupBy(*quote_all(keys)).agg(count("*").alias("copies")).where("copies > 1")
    )


def estimate_drift(
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    sample_size: int = 40_000,
) -> DataFrame:
    """Return one row with the fraction of mismatched keys, estimated from a sample of ``sample_size`` keys.

    Sampling the keys with the smallest hashes selects the same keys from both tables without a join
    and is deterministic across runs. Nearly all other keys are filtered out in the scan, before the shuffle.
    """
    key_hash = shiftrightunsigned(xxhash64(*quote_all(keys)), 1)
    sample_fraction = (
        _OVERSAMPLING_FACTOR * max(sample_size, 10_000) / max(source.count(), 1)
    )
    if sample_fraction < 1:
        is_candidate = key_hash < int(sample_fraction * 2**63)
        source = source.where(is_candidate)
        replica = replica.where(is_candidate)
    compared = compare_keys(source, replica, keys).select(
        key_hash.alias("rank"), expr("replica_count = 1 AND same_values AS agrees")
    )
    sample = compared.orderBy("rank", "agrees").limit(sample_size)
    return sample.selectExpr(
        "count(*) AS sampled_ids",
        "count_if(NOT agrees) AS disagreeing_ids",
        "try_divide(count_if(NOT agrees), count(*)) AS share",
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    """Pack the non-key columns into a struct for null-safe comparison."""
    return struct(*quote_all(exclude_names(df.columns, *keys) or keys))
