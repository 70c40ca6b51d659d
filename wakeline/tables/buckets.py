"""Parquet directories bucketed by key, so that joins on that key avoid shuffling them.

Spark stores bucketing metadata only in its catalog, so a directory is temporarily registered as a table
while it is written or opened. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.functions.names import quote_all, sql_string_literal


class BucketSpec(NamedTuple):
    """A layout that hash-partitions rows by ``keys`` into ``count`` buckets."""

    keys: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each partition holds one bucket."""
        return df.repartition(self.count, *quote_all(self.keys))

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory without a shuffle. It must already have one bucket per partition."""
        with _temporary_table_name(df.sparkSession) as name:
            df.write.bucketBy(self.count, *self.keys).saveAsTable(
                name, format="parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory, exposing its bucketing to the query planner."""
        with _temporary_table_name(spark) as name:
            bucket_clause = f"CLUSTERED BY ({', '.join(quote_all(self.keys))}) INTO {self.count} BUCKETS"
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {sql_string_literal(path)}"
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"wakeline_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
