"""Shared Spark session and fixtures for per-test configuration overrides."""

import os
from pathlib import Path

import pytest

from wakeline import Warehouse, build_session
from wakeline.runtime import CHECKPOINT_DIR
from wakeline.settings import CHUNK_ROWS, HOT_KEY_ROWS, REWRITE_WHOLE_BYTES, TASK_LINKS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so run the tests in one with a DST gap in March.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample extracts at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session setting for the duration of the test."""
    original_values = {}

    def set_value(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_value
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths on small inputs: chunking, salting, partial rewrites, no broadcast joins."""
    configure(CHUNK_ROWS.name, 5)
    configure(HOT_KEY_ROWS.name, 3)
    configure(REWRITE_WHOLE_BYTES.name, 0)
    configure(TASK_LINKS.name, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small", "large"])
def at_either_scale(request):
    """Run a test twice: with the default settings and with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
