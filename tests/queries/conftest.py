"""Fixtures providing the extract directories used by the query tests."""

import pytest

from tests.support.odd_database import (
    make_empty_tables,
    make_edge_case_tables,
    write_extracts,
)


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_extracts(make_edge_case_tables(seed=1), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_extracts(make_empty_tables(), tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def unregistered_folder(spark, tmp_path_factory):
    return write_extracts(
        {**make_edge_case_tables(seed=2), "sync_control": []},
        tmp_path_factory.mktemp("unregistered"),
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    """Return the realistic, edge-case or empty dataset directory. Edge cases use the large-data code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_folder")
