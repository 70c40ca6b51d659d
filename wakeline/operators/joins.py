"""Equi-joins that handle data skew caused by hot keys.

The large table is always on the left of an inner, left, semi or anti join, where adaptive query
execution (AQE) can split skewed partitions. AQE only splits partitions of hundreds of compressed
megabytes or more, so joins on logs and replicas salt their hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wakeline.functions.names import quoted_col, quote_all
from wakeline.functions.times import zone_free_literal
from wakeline.runtime import fits_broadcast, shuffle_partitions
from wakeline.settings import HOT_KEY_ROWS

# Expected sample count for a key at the hot-key threshold, large enough to distinguish it from sampling noise.
_SAMPLES_PER_HOT_KEY = 100

# Only the most frequent keys are salted. Any other key has less than 1% of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 100

_SALT = "_salt"


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, salting hot keys across all partitions.

    The lookup row of a hot key is replicated for every salt value. Hot keys are detected by sampling
    ``rows``, or ``sample_of``, the stored table they derive from. Sampling and salting are skipped
    if Spark will broadcast the lookup.
    """
    key_hash = xxhash64(*quote_all(keys))
    hot_hashes = (
        []
        if fits_broadcast(lookup_df)
        else _find_frequent_values(rows if sample_of is None else sample_of, key_hash)
    )
    if not hot_hashes:
        return rows.join(lookup_df, list(keys), how)

    # Align the join key types, since equal values of different types can hash differently.
    cast_lookup_df = lookup_df.withColumns(
        {key: quoted_col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    num_salts = when(
        key_hash.isin(hot_hashes), shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_df = rows.withColumn(_SALT, spark_partition_id() % num_salts)
    salted_lookup_df = cast_lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, _SALT], how).drop(_SALT)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a sample of ``rows`` contains a key frequent enough to need salting."""
    return bool(_find_frequent_values(rows, xxhash64(*quote_all(keys))))


def lookup_by_keys(
    stored: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in ``keys_df``. A range filter on the leading key enables data skipping."""
    leading_key = quoted_col(keys[0])
    min_key, max_key = map(
        zone_free_literal, keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
    )
    in_range_df = stored.where(leading_key.between(min_key, max_key))
    return _restore_column_order(
        stored,
        salted_join(in_range_df, keys_df.select(*quote_all(keys)), keys, "left_semi"),
    )


def drop_keys(stored: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored rows whose key is not in ``unwanted``, using a salted anti join."""
    return _restore_column_order(
        stored,
        salted_join(stored, unwanted.select(*quote_all(keys)), keys, "left_anti"),
    )


def lookup_by_unique_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join like ``lookup_by_keys``, for rows that have unique keys and need no salting."""
    return _restore_column_order(
        rows, rows.join(keys_df.select(*quote_all(keys)), list(keys), "left_semi")
    )


def without_keys(
    rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join like ``drop_keys``, for rows that have unique keys and need no salting."""
    return _restore_column_order(
        rows, rows.join(unwanted.select(*quote_all(keys)), list(keys), "left_anti")
    )


def join_aggregate(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``aggregated_df``, which has just been aggregated to one row per key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. The
    aggregate is already partitioned by the join key and would not be shuffled again, so it is
    rebalanced first. As the smaller side, it is still broadcast if its size allows.
    """
    return rows.join(aggregated_df.hint("rebalance"), list(keys), how)


def count_rows_per_key(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the row count of each key in ``keys_df`` as ``count_col``, omitting keys with no rows.

    Aggregating before the join reduces hot keys ahead of the shuffle. If ``keys_df`` is small enough
    to broadcast, Spark pushes the semi join below the aggregation and shuffles only the matches.
    """
    return lookup_by_unique_keys(
        rows.groupBy(*quote_all(keys)).agg(count("*").alias(count_col)), keys_df, keys
    )


def _find_frequent_values(rows: DataFrame, value: Column) -> list[int]:
    hot_key_threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    counts_df = (
        rows.sample(fraction=fraction, seed=0).groupBy(value.alias("value")).count()
    )
    frequent_df = counts_df.where(col("count") >= fraction * hot_key_threshold).orderBy(
        desc("count")
    )
    return [row.value for row in frequent_df.take(_MAX_SALTED_KEYS)]


def _restore_column_order(original_df: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Restore the original column order, since joining on column names moves the join keys to the front."""
    return joined_df.select(*quote_all(original_df.columns))
