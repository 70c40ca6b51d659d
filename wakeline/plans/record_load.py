"""Load change records delivered by an external system as JSON lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from wakeline.sources.records import REJECTED, parse_records
from wakeline.tables.table import Table, TableVersion


def load_records(
    input_path: str,
    schema: StructType,
    table: Table,
    quarantine_path: str,
    raw_line_column: str | None = None,
) -> TableVersion:
    """Append the lines in ``input_path`` that match ``schema`` to the table, and quarantine the rest unchanged.

    Each line is parsed once. Valid rows are committed only after the rejected lines have been written.
    ``raw_line_column`` optionally names an extra column that holds each row's original line.
    """
    parsed_df = parse_records(
        table.spark.read.text(input_path), schema, raw_line_column
    )
    valid_files, rejected_files = table.stage_apart(parsed_df, isnull(REJECTED))
    rejected_files.read().select(REJECTED).write.mode("append").text(quarantine_path)
    return table.append_staged(
        replace(valid_files, schema=parsed_df.drop(REJECTED).schema)
    )
