"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables comes from
the environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pitwall.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.enabled": "false", "spark.driver.memory": "8g"}
    probe = build_session("local[8]", "pitwall-tests", shuffle_partitions=8, extra=extra)
    if not probe.conf.get("spark.checkpoint.dir", None):
        # Tests only: give the session its own shared folder when none is set.
        probe.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pitwall-ck-"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe
    probe.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
