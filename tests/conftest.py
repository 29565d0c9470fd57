import os
import tempfile

import pytest

from tillroll.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one table set; TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("tillroll-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-ckpt-", dir="/tmp"))
    yield s
    s.stop()
