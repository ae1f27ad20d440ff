import os

import pytest

from fleetgraph.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="fleetgraph-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return f"{data_root}/sf0.001"
