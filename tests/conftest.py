"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tillscope.session import build_session
from tillscope.skew import MAX_TASK_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Write small edge-case tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(spark, data_dir)
    return data_dir


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["ordinary", "hot"])
def either_route(request, configure):
    """Run a test twice: with default settings, and with markets of more than three rows treated as hot keys."""
    if request.param == "hot":
        configure(MAX_TASK_ROWS_SETTING, 3)
