"""Skew-tolerant lag, lead and running aggregates that avoid a single-task bottleneck.

A plain window sends all rows of a key to one task, and an unpartitioned window sends every row. This
module splits long sequences into ranges, called chunks. Each chunk gets its own window, and one summary
row per chunk carries values across chunk boundaries. The result is identical to that of a single window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.names import quote_all
from wakeline.operators.ranges import compute_range_boundaries
from wakeline.runtime import materialize, shuffle_partitions
from wakeline.settings import CHUNK_ROWS

# Chunks are hash-partitioned, so partitions are only balanced if each gets several chunks.
_CHUNKS_PER_PARTITION = 8

_ALL = "_all"
_CHUNK = "_chunk"
_IS_COPY = "_is_copy"
_KEY_HASH = "_key_hash"
_PLACE = "_sequence_place"


@dataclass(frozen=True)
class ScanSpec:
    """The window columns to add to a sequence. Each mapping goes from output column name to input expression.

    Attributes:
        order: The columns to sort the sequence by.
        previous: The last non-null input before the current row.
        following: The first non-null input after the current row.
        running: The running sum, including the current row. Inputs must not be null.
        drop_copies: Whether to deduplicate rows with the same sort key, keeping one of them.
        greatest: The running maximum, including the current row.
    """

    order: Sequence[str]
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)
    running: Mapping[str, Column] = field(default_factory=dict)
    drop_copies: bool = False
    greatest: Mapping[str, Column] = field(default_factory=dict)

    @property
    def inputs(self) -> dict[str, Column]:
        """The input expression for each output column."""
        return {**self.previous, **self.following, **self.running, **self.greatest}


def scan_by_key(
    df: DataFrame,
    keys: Sequence[str],
    scan: ScanSpec,
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Apply ``scan`` per key with a single shuffle of the rows. Keys must not be null.

    Only hot keys, which exceed one chunk, are split. They are detected by sampling ``df``, or
    ``sample_of`` if that has the same keys and sort columns and is cheaper to read. Misclassifying
    a key only affects performance, not the result.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*quote_all(keys))
    sort_keys_df = (df if sample_of is None else sample_of).select(
        key_hash.alias(_KEY_HASH), *quote_all(scan.order)
    )
    boundaries = compute_range_boundaries(
        sort_keys_df,
        _CHUNKS_PER_PARTITION * shuffle_partitions(spark),
        CHUNK_ROWS.of(spark),
    )
    hot_key_hashes = {
        key
        for key, count in Counter(
            point[_KEY_HASH] for point in boundaries.points
        ).items()
        if count > 1
    }
    if not hot_key_hashes:
        return _scan_groups(df, keys, scan)
    if scan.drop_copies and any(
        lower == upper for lower, upper in pairwise(boundaries.points)
    ):
        # Duplicates of one row fill whole chunks and no boundary can split them, so deduplicate before the shuffle.
        keyed_df = df.withColumn(_PLACE, struct(*quote_all([*keys, *scan.order])))
        df = keyed_df.dropDuplicates([_PLACE]).drop(_PLACE)

    is_hot_key = col(_KEY_HASH).isin(sorted(hot_key_hashes))
    hot_key_boundaries = boundaries.where(
        lambda point: point[_KEY_HASH] in hot_key_hashes
    )
    chunked_df = hot_key_boundaries.number(
        df.withColumn(_KEY_HASH, key_hash), _CHUNK, only=is_hot_key
    )
    return _scan_chunks(
        chunked_df, keys, scan, spanning=chunked_df.where(is_hot_key)
    ).drop(_KEY_HASH)


def scan_all(df: DataFrame, scan: ScanSpec) -> DataFrame:
    """Apply ``scan`` to all rows as if they shared one hot key. Materializes the input to avoid recomputing it."""
    materialized_df = materialize(df.withColumn(_ALL, lit(True)), "sequence")
    return scan_by_key(materialized_df, [_ALL], scan).drop(_ALL)


def scan_ranges(
    df: DataFrame, keys: Sequence[str], scan: ScanSpec, chunk_id: Column
) -> DataFrame:
    """Apply ``scan`` using caller-defined chunks. ``chunk_id`` must be non-decreasing in the sort order."""
    chunked_df = df.withColumn(_CHUNK, chunk_id)
    return _scan_chunks(chunked_df, keys, scan, spanning=chunked_df)


def _scan_groups(df: DataFrame, group_cols: Sequence[str], scan: ScanSpec) -> DataFrame:
    """Apply ``scan`` with a plain window, for groups known to fit in one task."""
    window = Window.partitionBy(*quote_all(group_cols)).orderBy(*quote_all(scan.order))
    if scan.drop_copies:
        flagged_df = df.withColumn(
            _IS_COPY, row_number().over(window) > rank().over(window)
        )
        df = flagged_df.where(~col(_IS_COPY)).drop(_IS_COPY)
    return df.withColumns(
        _window_columns(scan, scan.inputs, window, sum_until=Window.currentRow)
    )


def _scan_chunks(
    chunked_df: DataFrame, keys: Sequence[str], scan: ScanSpec, spanning: DataFrame
) -> DataFrame:
    """Scan each chunk and apply its carry values. ``spanning`` must contain all rows of multi-chunk keys."""
    group_cols = [*keys, _CHUNK]
    joined_df = _scan_groups(chunked_df, group_cols, scan).join(
        _compute_chunk_carry(spanning, keys, scan), group_cols, "left"
    )
    output_cols = {
        name: coalesce(name, _carry_column_name(name))
        for name in (*scan.previous, *scan.following)
    }
    output_cols |= {
        name: col(name) + coalesce(_carry_column_name(name), lit(0))
        for name in scan.running
    }
    output_cols |= {
        name: F.greatest(name, _carry_column_name(name)) for name in scan.greatest
    }
    return joined_df.withColumns(output_cols).drop(
        _CHUNK, *map(_carry_column_name, scan.inputs)
    )


def _compute_chunk_carry(
    chunked_df: DataFrame, keys: Sequence[str], scan: ScanSpec
) -> DataFrame:
    """Return one row per chunk with the values carried over from preceding and following chunks."""
    group_cols = [*quote_all(keys), _CHUNK]
    # Wrap the sort key in a struct so the steps below cannot reuse an earlier, skewed shuffle on one of its columns.
    sort_key = struct(*quote_all(scan.order)).alias(_PLACE)
    inputs_df = chunked_df.withColumns(scan.inputs).select(
        *group_cols, sort_key, *scan.inputs
    )
    if scan.drop_copies and scan.running:
        inputs_df = inputs_df.distinct()
    summaries_df = inputs_df.groupBy(*group_cols).agg(
        *(
            max_by(name, when(isnotnull(name), col(_PLACE))).alias(name)
            for name in scan.previous
        ),
        *(
            min_by(name, when(isnotnull(name), col(_PLACE))).alias(name)
            for name in scan.following
        ),
        *(F.sum(name).alias(name) for name in scan.running),
        *(F.max(name).alias(name) for name in scan.greatest),
    )
    chunk_window = Window.partitionBy(*quote_all(keys)).orderBy(_CHUNK)
    carry_cols = _window_columns(
        scan, {name: col(name) for name in scan.inputs}, chunk_window, sum_until=-1
    )
    return summaries_df.select(
        *group_cols,
        *(value.alias(_carry_column_name(name)) for name, value in carry_cols.items()),
    )


def _window_columns(
    scan: ScanSpec, inputs: Mapping[str, Column], window: WindowSpec, sum_until: int
) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, sum_until)
    columns = {
        name: _nearest_non_null("lag", inputs[name]).over(window)
        for name in scan.previous
    }
    columns |= {
        name: _nearest_non_null("lead", inputs[name]).over(window)
        for name in scan.following
    }
    columns |= {
        name: F.max(inputs[name]).over(running_window) for name in scan.greatest
    }
    return columns | {
        name: F.sum(inputs[name]).over(running_window) for name in scan.running
    }


def _nearest_non_null(function_name: str, value: Column) -> Column:
    """Call ``lag`` or ``lead`` with IGNORE NULLS, which the Python functions do not expose."""
    return call_function(function_name, value, lit(1), lit(None), lit(True))


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
