import os
import tempfile

import pytest

from opsdeck.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="opsdeck-test-")
    session = build_session(
        "opsdeck-tests", master="local[*]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")
