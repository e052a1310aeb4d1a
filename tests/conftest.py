"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pos_compare import data_dir, duck_views

from tillstat.session import local_session

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="tillstat-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillstat-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(root):
    return duck_views(root)
