"""Shared fixtures: one local session, the test-data folders, table views for DuckDB."""

from __future__ import annotations

import os

import pytest

from widelab.session import build_session, checkpoint_root

from small_study import write_study


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", shuffle_partitions=8, app_name="widelab-tests")
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def study(spark, tmp_path_factory) -> str:
    """Folder with the tables of the small study."""
    folder = str(tmp_path_factory.mktemp("study"))
    write_study(spark, folder)
    return folder
