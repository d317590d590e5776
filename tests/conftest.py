import os
import tempfile

import pytest

from tidemark.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="tidemark-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = os.path.join(_data_root(), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(_data_root().rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return odd
