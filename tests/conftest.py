import os
from pathlib import Path

import pytest

from barrilake.session import build_session
from barrilake.sources.tables import TableReader
from tests.awkward_city import write_edge_case_dataset, write_tables
from tests.support import CLUSTER_LIKE_SETTINGS


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    """Local Spark session that retries failed tasks, as a cluster would."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session(
        "tests", {**settings, "spark.checkpoint.dir": str(shared_dir)}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Spark session that forces large-data execution paths on small inputs and uses a time zone far from UTC."""
    session = spark.newSession()
    for name, value in {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables under sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> TableReader:
    return TableReader(spark, awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
