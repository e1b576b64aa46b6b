from __future__ import annotations

import os
import tempfile

import pytest

from helpers import DATA_DIR

from shoplens.session import local_session


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=scratch)
    yield s


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_DIR, "odd")
