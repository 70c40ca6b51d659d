"""Query context for the ``works`` database: its two CDC tables, their destinations and the warehouse state."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import cached_property
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from wakeline.layout import CONTROL_SCHEMA
from wakeline.operators.changes import between, high_water_mark
from wakeline.operators.control import get_min_lsn, matches_destination
from wakeline.operators.merge import MergeRule
from wakeline.plans.sync import Replicator
from wakeline.runtime import new_scratch_path, run_concurrently
from wakeline.sources.extracts import Extracts
from wakeline.sources.source import FrameSource
from wakeline.spec import TableSpec
from wakeline.tables.control import (
    ControlStore,
    ControlTable,
    Replication,
    build_replication_filter,
)
from wakeline.tables.landing import LandingTable
from wakeline.tables.table import Table
from wakeline.tables.warehouse import Warehouse, destination_name

DATABASE = "works"
PROJECT = "dw"

# Destinations that the replica and landing table extracts belong to.
MAIN_ROWS = "dw.main.source_rows"
MAIN_LINES = "dw.main.wide_rows"

# Fixed current time for the queries: the start of the day after the logs end.
NOW = datetime(2025, 4, 1)

# Default point in time for rolling tables forward or back.
AS_OF = datetime(2025, 3, 24, 12)

ROW_KEY_COLUMNS = ("id",)
ROW_VALUE_COLUMNS = ("time_created", "str_field", "float_field")
LINE_KEY_COLUMNS = ("id", "line_no")

LOGS = {"source_rows": "change_log", "wide_rows": "wide_changes"}
KEYS = {"source_rows": ROW_KEY_COLUMNS, "wide_rows": LINE_KEY_COLUMNS}

# The extracts store these columns as strings, so their warehouse types cannot be inferred.
DECLARED_TYPES = {"wide_rows": {"slot_time": "TIME", "sent_at": "DATETIME"}}

_POSITION_SCHEMA = "start_lsn binary, seqval binary, operation int"
_ROW_SCHEMA = (
    "id bigint, time_created timestamp_ntz, str_field string, float_field double"
)
_LINE_SCHEMA = """id bigint, line_no bigint, qty smallint, amount decimal(19,4), ratio float, is_open boolean, due_date date,
           slot_time string, edited_at timestamp_ntz, sent_at string, row_guid string, payload binary, note string"""

SCHEMAS = {
    "source_rows": _ROW_SCHEMA,
    "change_log": f"{_POSITION_SCHEMA}, update_mask binary, {_ROW_SCHEMA}",
    "replica_rows": _ROW_SCHEMA,
    "landing_rows": f"cdc_operation bigint, {_ROW_SCHEMA}, change_datetime timestamp_ntz, normalized_time timestamp_ntz",
    "wide_rows": _LINE_SCHEMA,
    "wide_changes": f"{_POSITION_SCHEMA}, {_LINE_SCHEMA}",
    "sync_control": CONTROL_SCHEMA,
}

AnyTable = TypeVar("AnyTable", bound=Table)


class QueryContext:
    """Access to a directory of extracts and a new warehouse initialized from them without copying data."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.extracts = Extracts(spark, DATABASE, folder, LOGS, SCHEMAS)

    def read(self, name: str) -> DataFrame:
        """Read an extract by name."""
        return self.extracts.rows(name)

    def source(self, table: str, discover: bool = False) -> FrameSource:
        """Open a source table. With ``discover``, infer the schema from its files instead of using the declared one."""
        extracts = (
            replace(self.extracts, schemas={**SCHEMAS, table: None})
            if discover
            else self.extracts
        )
        schema = extracts.rows(table).schema
        return extracts.open(
            TableSpec.from_schema(
                DATABASE, table, schema, KEYS[table], DECLARED_TYPES.get(table)
            )
        )

    def high_water_mark(self) -> bytes | None:
        """Return the database's latest committed LSN."""
        return high_water_mark(self.extracts.commits())

    def position(self, destination: str) -> bytes | None:
        """Return a destination's minimum synced LSN, or None if no active control row has one."""
        return get_min_lsn(self.read("sync_control"), matches_destination(destination))

    def own_rows(self, table: str) -> Column:
        """Build a filter for the control rows that exactly match a table's replication to the ``main`` dataset."""
        return build_replication_filter(
            [Replication(DATABASE, table, destination_name(PROJECT, "main", table))]
        )

    def unread_range(self, destination: str) -> tuple[bytes | None, bytes | None]:
        """Return the LSN range that the destination's next sync would read."""
        return tuple(
            run_concurrently(
                self.spark, lambda: self.position(destination), self.high_water_mark
            )
        )

    def backlog(self, log: str, destination: str) -> tuple[DataFrame, DataFrame]:
        """Return the changes and commit records in the destination's unread LSN range."""
        lsn_range = self.unread_range(destination)
        return between(self.read(log), *lsn_range), between(
            self.read("commit_times"), *lsn_range
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        """A new warehouse in the session's checkpoint directory."""
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))

    def start_control(self) -> ControlTable:
        """Initialize the warehouse's control table from ``sync_control``."""
        return self._started_from("sync_control", self.warehouse.control())

    def start_replica(self, destination: str = MAIN_ROWS) -> Table:
        """Initialize a destination's replica from ``replica_rows``."""
        return self._started_from("replica_rows", self.warehouse.replica(destination))

    def start_landing(self) -> LandingTable:
        """Initialize the main destination's landing table from ``landing_rows``."""
        return self._started_from("landing_rows", self.warehouse.landing(MAIN_ROWS))

    def replicator(
        self,
        rule: MergeRule = MergeRule.REPLACE,
        control: ControlStore | None = None,
        refuse_expired: bool = False,
    ) -> Replicator:
        """Create a replicator with its clock frozen at ``NOW``, using a new control table by default.

        The queries process whatever changes remain in the extracts, so an LSN older than the first
        available commit is accepted unless ``refuse_expired`` is set.
        """
        return Replicator(
            self.warehouse,
            control or self.start_control(),
            rule,
            lambda: NOW,
            refuse_expired,
        )

    def _started_from(self, extract_name: str, table: AnyTable) -> AnyTable:
        table.adopt(self.extracts.path(extract_name), self.read(extract_name).schema)
        return table
