"""Wakeline replicates database tables to a warehouse using change data capture (CDC) on Spark.

This module exports everything a replication job needs. The individual steps, along with reporting
and repair utilities, are in ``operators``, ``plans`` and ``streaming``.
"""

from wakeline.operators.merge import MergeRule
from wakeline.plans.sync import Replicator, RunRefused, RunReport
from wakeline.runtime import build_session
from wakeline.sources.extracts import Extracts
from wakeline.sources.source import FrameSource
from wakeline.spec import TableSpec, UnsupportedTable
from wakeline.tables.control import Replication
from wakeline.tables.warehouse import Warehouse

__all__ = [
    "Extracts",
    "FrameSource",
    "MergeRule",
    "Replication",
    "Replicator",
    "RunRefused",
    "RunReport",
    "TableSpec",
    "UnsupportedTable",
    "Warehouse",
    "build_session",
]
