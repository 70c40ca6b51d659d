"""Replay stored tables through a streaming job, for backfills or testing against real changes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wakeline.files import HadoopFileSystem, uri_to_path
from wakeline.functions.names import quote_all
from wakeline.operators.ranges import compute_range_boundaries
from wakeline.runtime import new_scratch_path
from wakeline.streaming.feeds import ARRIVAL, read_change_files, with_arrival_order

_DELIVERY_COLUMN = "delivery_"


class Replay:
    """Replays every row unchanged, split into ``deliveries`` batches of files."""

    def __init__(self, spark: SparkSession, deliveries: int = 3) -> None:
        self._spark, self._deliveries = spark, deliveries
        self._files = HadoopFileSystem(spark)
        self._folder = new_scratch_path(spark, "replay")
        self._inputs: list[str] = []

    def stream(self, source_df: DataFrame, in_order: bool = False) -> DataFrame:
        """Return a stream that replays ``source_df``, which must select unmodified columns of one Parquet table.

        A directory with at least one file per batch is streamed in place, oldest files first. Other tables
        are copied and partitioned into batches. ``in_order`` forces a copy, replays in file name and row
        order, and adds the ``ARRIVAL`` column.
        """
        files = source_df.inputFiles()
        source_dirs = {uri_to_path(file).rpartition("/")[0] for file in files}
        if (
            not in_order
            and len(files) >= max(self._deliveries, 2)
            and len(source_dirs) == 1
        ):
            return read_change_files(
                self._spark,
                *source_dirs,
                source_df.schema,
                math.ceil(len(files) / self._deliveries),
            )

        input_dir = f"{self._folder}/input-{len(self._inputs)}"
        self._inputs.append(input_dir)
        arrival_df = with_arrival_order(source_df, by_name=True)
        schema = (arrival_df if in_order else source_df).schema
        batched_df = compute_range_boundaries(
            arrival_df.select(ARRIVAL), self._deliveries
        ).number(arrival_df, _DELIVERY_COLUMN)
        batched_df.select(*quote_all(schema.names), _DELIVERY_COLUMN).write.partitionBy(
            _DELIVERY_COLUMN
        ).parquet(f"{input_dir}/waiting")
        self._files.make_folder(f"{input_dir}/arrived")
        return read_change_files(self._spark, f"{input_dir}/arrived", schema)

    def run(self, writer: DataStreamWriter) -> None:
        """Deliver each batch of files, then run the query from its checkpoint until it has caught up."""
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        ).trigger(availableNow=True)
        for batch_index in range(self._deliveries):
            for input_dir in self._inputs:
                batch_dir = f"{input_dir}/waiting/{_DELIVERY_COLUMN}={batch_index}"
                if self._files.exists(batch_dir):
                    self._files.move(batch_dir, f"{input_dir}/arrived/{batch_index}")
            writer.start().awaitTermination()
