"""Incremental exact deduplication of document batches against a persistent digest index.

Only DataFrame functions are used, and no text is shuffled. The index is a Parquet table bucketed
and sorted by digest, so the sort-merge join with a batch shuffles only the batch side.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lower, regexp_replace, sha2, unhex

from wakeline.files import HadoopFileSystem
from wakeline.functions.names import sql_string_literal
from wakeline.llm.frames import join_lookup, store, text_or_empty
from wakeline.runtime import shuffle_partitions


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` after collapsing each run of ASCII whitespace to one space."""
    # The pattern skips single spaces, since replacing each with itself would dominate the runtime.
    return unhex(
        sha2(
            regexp_replace(
                text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
            ),
            256,
        )
    )


class DigestIndex:
    """A persistent index from the ``digest`` of every text seen so far to the ``keep_id`` of its retained document.

    The index is stored under ``path`` and can be reopened by later sessions. The number of ``buckets``
    is fixed at creation and defaults to the session's shuffle partition count. Only one job may write
    to an index at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        fs = HadoopFileSystem(spark)
        self._spark, path = spark, fs.qualified(path)
        bucket_count_path = f"{path}/buckets"
        location = f"{path}/digests"
        if not fs.exists(bucket_count_path):
            fs.make_folder(location)
            fs.publish_text(
                bucket_count_path, str(buckets or shuffle_partitions(spark))
            )
        self.buckets = int(fs.read_text(bucket_count_path))
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {sql_string_literal(location)}"
        )

    def entries(self) -> DataFrame:
        """Refresh and return the index table."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``digest`` is not in the index."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and flag which of its rows to keep.

        The result has one row per input row, with only the columns ``doc_id``, ``keep_id``, ``group_size``
        (the number of batch rows with that text), ``kept`` and ``text_sha256``. A text from an earlier batch
        retains its ``keep_id``. For a new text, the smallest ``doc_id`` is kept, only once if its row is
        duplicated. This is idempotent: re-adding a batch returns the same result, so a failed job can be rerun.
        """
        hashed = docs.select(
            col("doc_id").cast("long"), text_digest(text_or_empty()).alias("digest")
        )
        doc_counts = store(hashed.groupBy("digest", "doc_id").count(), "digests")
        groups = doc_counts.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.sum("count").alias("group_size")
        )
        # Materialize first, or Spark pushes the anti-join below the aggregation, where duplicates would cause skew.
        groups = store(groups, "texts")
        self._append_unseen(groups.select("digest", "first_id"))

        joined = join_lookup(
            doc_counts,
            groups.join(self.entries().hint("merge"), "digest").drop("first_id"),
            ["digest"],
        )
        return joined.withColumn("copy", explode(expr("sequence(1L, count)"))).select(
            "doc_id",
            "keep_id",
            "group_size",
            expr("doc_id <=> keep_id AND copy = 1").alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def compact_into(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Write a compacted copy with one file per bucket. Run periodically, as every batch adds a file per bucket."""
        compacted = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted._append_unseen(self.entries())
        return compacted

    def _append_unseen(self, entries: DataFrame) -> None:
        new_entries = store(self.unseen(entries), "new-digests")
        new_entries.repartition(self.buckets, "digest").write.insertInto(self._table)
