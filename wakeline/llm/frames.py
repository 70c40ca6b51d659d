"""DataFrame helpers for keying corpus rows, materializing intermediate tables and joining results back."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    nullif,
    row_number,
    struct,
    transform,
    xxhash64,
)

from wakeline.operators.joins import salted_join
from wakeline.runtime import materialize

ROW_KEY = ["row_id", "row_tag"]

ResultColumns = Callable[[Column], Mapping[str, Column]]

_NULL_ID = 2**63 - 1
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` as valid UTF-8, which Python requires. Invalid bytes become replacement characters."""
    return make_valid_utf8(text_or_empty())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda reads it for every array element."""
    return transform(array(value), func)[0]


def row_key() -> list[Column]:
    """Return two numeric key columns that sort documents by id and match only for rows with the same id and text.

    The key depends only on the row, so it is stable across task retries.
    """
    row_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    return [row_id.alias("row_id"), xxhash64(text_or_empty()).alias("row_tag")]


def row_id_to_doc_id(row_id: Column) -> Column:
    """Convert a ``row_id`` back to its ``doc_id``, restoring nulls."""
    return nullif(row_id, lit(_NULL_ID))


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back, letting Spark clean up upstream shuffle files.

    No later stage needs those files, and they would otherwise fill the executors' disks.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, with a ``lookup`` table that has one row per key.

    The lookup table is materialized first so that it is broadcast only if its actual size allows.
    Otherwise, hot keys are salted.
    """
    return salted_join(rows, store(lookup, "summary"), keys, how)


def join_row_results(
    texts: DataFrame,
    results: DataFrame,
    key: Sequence[str] = ROW_KEY,
    how: str = "inner",
) -> DataFrame:
    """Join corpus rows with their ``results`` using a sort-merge join.

    The results grow with the corpus, and their compressed size is a poor estimate of memory use. They are
    therefore never broadcast, and a small test run uses the same plan as the full corpus.
    """
    return texts.join(results.hint("merge"), list(key), how)


def with_derived_columns(
    docs: DataFrame, result: Column, derive_columns: ResultColumns
) -> DataFrame:
    """Add columns derived from an expensive ``result`` expression, which is evaluated only once."""
    temp_col = unique_column_name(docs, "result")
    return (
        docs.withColumn(temp_col, result)
        .withColumns(dict(derive_columns(col(temp_col))))
        .drop(temp_col)
    )


def with_joined_results(
    docs: DataFrame, results: DataFrame, derive_columns: ResultColumns
) -> DataFrame:
    """Left-join ``results``, which must be unique on ``ROW_KEY``, and add the derived columns to ``docs``.

    ``derive_columns`` receives a struct of the result columns, all null for an unmatched document. Its extra
    ``is_repeat`` field is true for all but one of the rows with the same id and text.
    """
    join_keys = [unique_column_name(docs, name) for name in ROW_KEY]
    aliases = {name: unique_column_name(docs, name) for name in results.columns}
    keyed = docs.withColumns(dict(zip(join_keys, row_key(), strict=True)))
    joined = join_row_results(keyed, results.toDF(*aliases.values()), join_keys, "left")
    is_duplicate = (
        row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)) > 1
    )
    result = struct(
        *(col(alias).alias(name) for name, alias in aliases.items()),
        is_duplicate.alias("is_repeat"),
    )
    return joined.withColumns(dict(derive_columns(result))).drop(*aliases.values())


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def make_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so reading it needs neither Python nor Arrow."""
    columns = [
        lit(list(values)).alias(name)
        for values, name in zip(zip(*rows), names, strict=True)
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(*columns)
        .select(inline(arrays_zip(*names)))
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size model or vocabulary to each Python worker once, along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles to the wrapped value. Broadcasts use plain pickle, which would require workers to import the class."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
