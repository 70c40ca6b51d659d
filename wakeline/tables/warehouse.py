"""The warehouse directory, which stores replicas, landing tables and the jobs' other tables."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wakeline.files import HadoopFileSystem
from wakeline.functions.names import quote
from wakeline.layout import LANDING_SUFFIX, landing_schema
from wakeline.tables.control import ControlTable
from wakeline.tables.landing import LandingTable
from wakeline.tables.table import Table

_PLAIN_NAME_PATTERN = re.compile("[a-z0-9][a-z0-9_.]{0,199}")
_SQL_NAME_PATTERN = re.compile("[A-Za-z0-9_]+")


def destination_name(
    project: str, dataset: str, source_table: str, destination_table: str | None = None
) -> str:
    """Return ``project.dataset.table``, where the table name defaults to that of the source table."""
    return f"{project}.{dataset}.{destination_table or source_table}"


def folder_name(name: str) -> str:
    """Return the directory name for a table. Names come from control rows, so unsafe ones are sanitized."""
    if _PLAIN_NAME_PATTERN.fullmatch(name):
        return name
    return f"{re.sub('[^A-Za-z0-9]+', '_', name)[:100]}-{hashlib.sha256(name.encode()).hexdigest()[:16]}".lstrip(
        "_"
    )


class Warehouse:
    """The tables under ``root``. Replicas and landing tables use separate directories to prevent name collisions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)

    def control(self) -> ControlTable:
        """Return the control table for all replications into this warehouse."""
        return ControlTable(self.spark, f"{self.root}/control")

    def replica(self, destination: str, schema: StructType | None = None) -> Table:
        """Return the destination's replica of its source table."""
        return Table(
            self.spark, self.path("replicas", destination), schema, self._files
        )

    def landing(
        self, destination: str, schema: StructType | None = None
    ) -> LandingTable:
        """Return the destination's landing table, named ``<destination>_changes``."""
        return LandingTable(
            self.spark,
            self.path("landing", destination + LANDING_SUFFIX),
            schema,
            self._files,
        )

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return any other table, such as a history, quarantine or streaming aggregate table."""
        return Table(self.spark, self.path("tables", name), schema, self._files)

    def publish(self, destination: str) -> tuple[str, str]:
        """Register views in the session catalog for a loaded replica (``dataset.table``) and its landing table.

        Every later commit to either table refreshes its view. Returns the two view names.
        """
        dataset, table = destination.split(".")[-2:]
        if not _SQL_NAME_PATTERN.fullmatch(dataset + table):
            raise ValueError(
                f"{destination}: a catalog takes only letters, digits and underscores in names"
            )
        replica = self.replica(destination)
        landing = self.landing(
            destination, landing_schema(replica.current().rows.schema)
        )
        view_names = (
            f"{quote(dataset)}.{quote(table)}",
            f"{quote(dataset)}.{quote(table + LANDING_SUFFIX)}",
        )
        replica.expose_as(view_names[0])
        landing.expose_as(view_names[1])
        return view_names

    def path(self, category: str, name: str) -> str:
        """Return the path for ``name`` under the ``category`` subdirectory."""
        return f"{self.root}/{category}/{folder_name(name)}"
