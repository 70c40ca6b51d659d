"""Helpers for reading input tables and locating vocabularies for the built-in corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wakeline.files import HadoopFileSystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# A file in this size range warrants several tasks, but is likely one Parquet row group, which only one task can read.
_ONE_TASK_BYTES = 4 * 1024**2
_ROW_GROUP_BYTES = 128 * 1024**2


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a Parquet file or directory in ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it to use all cores if it is a single small file."""
    docs = read_table(spark, input_dir, "documents")
    fs = HadoopFileSystem(spark)
    paths = [f"{input_dir}/documents.parquet"]
    if fs.larger_than(paths, _ROW_GROUP_BYTES) or not fs.larger_than(
        paths, _ONE_TASK_BYTES
    ):
        return docs
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if len(docs.inputFiles()) == 1
        else docs
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already configured, since token ids are larger than their text."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)
