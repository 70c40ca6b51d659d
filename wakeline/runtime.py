"""Spark session utilities used by all jobs: shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.files import HadoopFileSystem, make_unique_path
from wakeline.settings import PARALLEL_JOBS

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark 4.1 can infer the wrong output partitioning for a union that feeds a join, e.g. in consecutive merges.
    "spark.sql.unionOutputPartitioning": "false",
    # Sync runs and micro-batches repeat the same query plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "wakeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Any other session also works."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within the broadcast threshold. Does not trigger a job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which is shared by all executors and survives their loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary
    directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return make_unique_path(get_checkpoint_dir(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it is small.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes the files on exit."""
    spark = rows.sparkSession
    with HadoopFileSystem(spark).temporary_folder(
        get_checkpoint_dir(spark)
    ) as temp_dir:
        yield _materialize_to_parquet(rows, f"{temp_dir}/rows")


def as_schema(schema: str | StructType) -> StructType:
    """A schema, or the one that a text such as ``id bigint, name string`` declares."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of job metadata, stored in the JVM to avoid starting Python workers."""
    struct_type = as_schema(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions involving it."""
    return create_local_df(spark, [], schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(PARALLEL_JOBS.of(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return parallel_map(spark, lambda action: action(), actions)


def iter_row_batches(rows: DataFrame, size: int = 256) -> Iterator[list[Row]]:
    """Yield rows on the driver in batches of at most ``size``, for callers that submit one Spark job per row."""
    row_iterator = rows.toLocalIterator()
    while batch := list(islice(row_iterator, size)):
        yield batch


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
