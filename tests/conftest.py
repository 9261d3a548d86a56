import os
import tempfile

import pytest

from vatio.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("vatio-tests", master="local[4]", shuffle_partitions=8,
                      **{"spark.driver.memory": "8g",
                         "spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                         "spark.sql.warehouse.dir": os.path.join(scratch, "wh")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return DATA_ROOT


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
