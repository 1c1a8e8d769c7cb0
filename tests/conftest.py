"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests import samples
from txnrisk.operators.lookup import BROADCAST_LIMIT_SETTING
from txnrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
    }
    session = build_session("txnrisk-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a session with lookup broadcasts disabled and a non-UTC time zone that observes daylight saving time."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    return session


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), {"saved_models": samples.MODELS}
    )


@pytest.fixture(scope="session")
def models_path(empty_dir):
    return f"{empty_dir}/saved_models.parquet"
