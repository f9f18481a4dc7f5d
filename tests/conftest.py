"""Shared Spark session and table folders for the test-suite.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table sets.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from incidentlake.session import build_session
    s = build_session("local[4]", app_name="incidentlake-tests", shuffle_partitions=8, driver_memory="8g",
                      extra={"spark.ui.showConsoleProgress": "false"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
