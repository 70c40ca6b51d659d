"""Load a full snapshot of a source table into its replica."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Observation
from pyspark.sql.functions import count

from wakeline.functions.lsn import format_lsn
from wakeline.runtime import create_empty_df
from wakeline.sources.source import Source
from wakeline.tables.table import Table
from wakeline.tables.warehouse import Warehouse


def copy_snapshot(source: Source, replica: Table, lsn: bytes | None = None) -> int:
    """Create or overwrite the replica, using warehouse types and no shuffle, and return the row count."""
    observation = Observation()
    snapshot_df = source.spec.replica_rows(source.snapshot()).observe(
        observation, count("*").alias("rows")
    )
    replica.overwrite(snapshot_df, lsn=format_lsn(lsn))
    return observation.get["rows"]


def run_full_load(
    source: Source, warehouse: Warehouse, destination: str, lsn: bytes, now: datetime
) -> int:
    """Fully reload a destination and return its row count.

    ``lsn`` must be read before this call, so that changes made during the copy have a higher LSN
    and are replayed by the next run. Pending landing rows predate the snapshot, so they are marked
    as merged without being applied. If the source schema has changed, the landing table is reset
    with the new schema; its earlier versions remain readable.
    """
    landing = warehouse.landing(destination)
    schema = source.spec.landing_schema
    landing_version = landing.current()
    row_count = copy_snapshot(source, warehouse.replica(destination), lsn)
    if landing_version.exists and landing_version.rows.fits(schema):
        landing.mark_merged(landing.unsettled(landing_version), now)
    elif landing_version.exists:
        landing.overwrite(create_empty_df(warehouse.spark, schema))
    return row_count
