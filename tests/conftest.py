import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shelfwise.session import prepare


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shelfwise-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[4]")
               .appName("shelfwise-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    prepare(session)
    yield session
    session.stop()
