import os

import pytest

from skysweep.session import build_session
from tests.support.datasets import write_edge_case_copy
from tests.support.rows import TableFactory


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with task retries enabled and a time zone far from UTC."""
    session = build_session(
        4,
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make(spark):
    return TableFactory(spark)


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory):
    return write_edge_case_copy(data_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
