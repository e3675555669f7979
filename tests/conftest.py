import os
import tempfile

import pytest

from pageloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("pageloom-tests", master="local[4]", shuffle_partitions=8,
                            driver_memory="6g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pageloom-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def base(request, data_root):
    return f"{data_root}/{request.param}"
