"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from changeloom import Lakehouse, build_session
from changeloom.plans.business import STATE_DIR_SETTING
from tests.messy import write_messy_folder
from tests.naive.world import NOW, World


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.changeloom.buckets": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark, request):
    """Return a function that sets a Spark config value for the rest of the test."""

    def set_value(name, value):
        spark.conf.set(name, value)
        request.addfinalizer(lambda: spark.conf.unset(name))

    return set_value


@pytest.fixture
def lasting_state(set_conf, tmp_path):
    """Configure and return a state directory shared by all plans in the test."""
    set_conf(STATE_DIR_SETTING, str(tmp_path / "state"))
    return tmp_path / "state"


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory containing the sample business dataset at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_folder(data_dir, seed=1)
    return World(data_dir)


@pytest.fixture
def data(tmp_path):
    """Create an empty data directory."""
    (tmp_path / "data").mkdir()
    return tmp_path / "data"


@pytest.fixture
def open_lake(spark, data, tmp_path):
    """Return a factory that opens a new Lakehouse on the same directories, simulating a process restart."""
    return lambda now=NOW: Lakehouse(
        spark, str(data), str(tmp_path / "state"), lambda: now
    )
