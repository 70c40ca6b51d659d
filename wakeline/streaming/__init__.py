"""Structured Streaming jobs that keep tables up to date as change files arrive.

Each job takes a streaming DataFrame and returns a writer, to which the caller adds a checkpoint
location and a trigger. Watermarks are not used because late changes must never be dropped. Job state
is stored in Parquet as a part of the target table and committed atomically with the data, which
makes batch retries idempotent.
"""
