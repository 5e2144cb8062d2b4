import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tests.compare import duck_views


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    from spreadscan.session import get_session

    s = get_session(
        "local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="spreadscan-tests-"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return duck_views(data_dir)


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return duck_views(odd_dir)


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(_data_root(), "sf0.1")
