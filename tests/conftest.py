import os
from pathlib import Path

import pytest

from branchlens.session import build_session
from tests.messy import generate_messy_tables
from tests.support import DealerDataBuilder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        cores=8,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving exposes timestamps that are not handled as wall-clock time.
            "spark.sql.session.timeZone": "America/Toronto",
            # The test tables are tiny, so startup time matters more than peak throughput.
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_folder):
    """Path to sample tables with the proportions of real dealer data."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Small tables with nulls, ties, duplicates, inconsistent spellings and boundary values."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=7))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def dealer(tmp_path):
    return DealerDataBuilder(tmp_path / "source")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
