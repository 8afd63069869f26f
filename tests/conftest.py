import os
import tempfile

import pytest

from rollcall.session import local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; taken from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="rollcall-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    root = os.path.join(data_root(), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    return root


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="rollcall-test-")
