import os
import tempfile

import pytest

from dealloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run locally, where no cluster names a checkpoint folder.
    ckpt = tempfile.mkdtemp(prefix="dealloom-test-ckpt-")
    s = build_session("local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
