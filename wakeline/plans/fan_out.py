"""Extract changes for all destinations of a table in a single pass over its log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wakeline.operators.changes import between, to_landing_rows
from wakeline.operators.control import filter_active, matches_table
from wakeline.runtime import parallel_map, materialized
from wakeline.sources.source import Source, require_max_lsn, read_net_changes
from wakeline.tables.fileset import FileSet
from wakeline.tables.warehouse import Warehouse


def land_for_destinations(
    source: Source, control_df: DataFrame, warehouse: Warehouse
) -> dict[str, FileSet]:
    """Append unread changes to each active destination's landing table and return the files per destination.

    All ranges end at the same LSN, so a key's latest change is the same in every range that contains
    the key. Net changes are therefore computed once, from the earliest start LSN, and then filtered to
    each destination's range. Checkpoints are not advanced, since nothing is merged.
    """
    spec = source.spec
    spec.require_mergeable(beside=["start_lsn"])
    destinations_df = (
        filter_active(control_df)
        .where(matches_table(spec.database, spec.name))
        .select("destination", "last_lsn_synced")
    )
    checkpoints = (
        destinations_df.dropna()
        .groupBy("destination")
        .agg(F.min("last_lsn_synced").alias("lsn"))
        .collect()
    )
    if not checkpoints:
        return {}
    min_lsn = min(checkpoint.lsn for checkpoint in checkpoints)
    max_lsn = require_max_lsn(source)
    changes_df = to_landing_rows(
        read_net_changes(source, min_lsn, max_lsn), spec, keep=["start_lsn"]
    )

    with materialized(changes_df) as materialized_df:

        def append_to_landing(checkpoint: Row) -> tuple[str, FileSet]:
            landing = warehouse.landing(checkpoint.destination, spec.landing_schema)
            staged_files = landing.stage(
                between(materialized_df, checkpoint.lsn, max_lsn).drop("start_lsn")
            )
            landing.append_staged(staged_files)
            return checkpoint.destination, staged_files

        return dict(parallel_map(warehouse.spark, append_to_landing, checkpoints))
