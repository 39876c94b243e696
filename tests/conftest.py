import os
import tempfile

import pytest

from staysense.session import ensure_checkpoint_dir, local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, app="staysense-tests", **{"spark__sql__shuffle__partitions": "8"})
    ensure_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="staysense-test-")
