"""Shared test fixtures: a local Spark session and the input table directories."""

import os

import pytest

from tallyboard.operators.lookup import BROADCAST_LIMIT_SETTING
from tallyboard.session import build_session
from tests.helpers import settings, write_tables
from tests.odd_rows import EDGE_CASE_TABLES


@pytest.fixture(scope="session")
def spark():
    local_conf = {"spark.master": "local[*]", "spark.driver.memory": "4g"}
    session = build_session(local_conf | {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EDGE_CASE_TABLES, ())
    )


@pytest.fixture
def folder(tmp_path):
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "state")


@pytest.fixture
def as_if_large(spark):
    """Force small inputs onto the large-input code paths: multiple partitions and no broadcast."""
    large_input_conf = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, large_input_conf):
        yield
