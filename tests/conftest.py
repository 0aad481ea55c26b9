import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tickwise.session import RECOMMENDED_CONF


def data_dir(sf: str) -> str:
    """Folder of the sample tables at scale ``sf`` (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickwise-test-")
    builder = (SparkSession.builder.master("local[4]").appName("tickwise-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their session, so they name the shared folder themselves.
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
