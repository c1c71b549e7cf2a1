"""Shared fixtures: a Spark session and directories of input tables."""

import os
from pathlib import Path

import pytest

from photomill.session import get_session
from photomill.sources.tables import SCHEMAS
from tests.support import odd_rows
from tests.support.tables import write_data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given():
    """Path to the provided test tables at a small scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large():
    """Path to the provided test tables at a scale factor where held-out accuracy is meaningful."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Path to small tables that consist mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.build_all_tables())


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, odd):
    """Path to the edge-case tables exported as the files of a data folder."""
    return write_data_folder(tmp_path_factory.mktemp("data"), odd)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to tables that are all empty except for the model tables."""
    rows_by_table = dict.fromkeys(SCHEMAS, [])
    rows_by_table.update(
        model_checkpoints=odd_rows.model_checkpoints(),
        model_files=odd_rows.model_files(),
    )
    return write_tables(tmp_path_factory.mktemp("empty"), **rows_by_table)


@pytest.fixture(params=["given", "odd"])
def tables(request):
    """Parametrize a test over the provided tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
