"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lakestar.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="lakestar-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakestar-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") if not os.path.isdir(
        data_dir("odd")
    ) else data_dir("odd")
