import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from stratalake.session import build_session

    scratch = tempfile.mkdtemp(prefix="stratalake-test-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.stratalake.lake.root": f"{scratch}/lake",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="stratalake-case-")
