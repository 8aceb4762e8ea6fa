from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import fleets
from wearcast.session import session_builder
from wearcast.sources.tables import read_fleet


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("wearcast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        # Fail any test that triggers an implicit cross join.
        .config("spark.sql.crossJoin.enabled", "false")
        # Use a zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return fleets.write_tables(
        tmp_path_factory.mktemp("awkward"), fleets.edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    return fleets.write_tables(
        tmp_path_factory.mktemp("learnable"), fleets.learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return fleets.write_tables(tmp_path_factory.mktemp("empty"), fleets.empty_tables())


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return read_fleet(spark, awkward_dir)


@pytest.fixture
def configure(spark):
    """Override Spark SQL options for one test. Teardown restores defaults, not previous values."""
    overridden_keys = []

    def set_option(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as they would at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
