import os
import tempfile

import pytest

from shelfcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfcast-test-")
    session = build_session(
        master="local[4]", app_name="shelfcast-tests", shuffle_partitions=4,
        **{"shelfcast.output.dir": os.path.join(scratch, "out"),
           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
           "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
