import os

import pytest

from echoterms.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="echoterms-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
