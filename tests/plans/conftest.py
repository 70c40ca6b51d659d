"""Fixtures for a source table and its replica after the initial load."""

import pytest

from tests.support.rows import hour
from tests.support.shop import DESTINATION, ITEMS, ShopTable
from wakeline import Replicator


@pytest.fixture
def replicator(warehouse):
    return Replicator(warehouse, warehouse.control(), clock=lambda: hour(1000))


@pytest.fixture
def items(spark, replicator):
    table = ShopTable(spark, {1: "anvil", 2: "bolt", 3: "chisel"})
    replicator.control.add(ITEMS)
    replicator.sync_table(table.source(), "dw", "main")
    return table


@pytest.fixture
def replica(warehouse):
    return warehouse.replica(DESTINATION)


@pytest.fixture
def landing(warehouse):
    return warehouse.landing(DESTINATION)
