import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    from stridekit.session import build_session

    s = build_session("local[4]", app="stridekit-tests", shuffle_partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stridekit-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck_sf(root):
    from tests.oracle import duck

    return duck(root)


@pytest.fixture(scope="session")
def duck_odd(odd_root):
    from tests.oracle import duck

    return duck(odd_root)
