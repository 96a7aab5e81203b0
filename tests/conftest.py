import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = SparkSession.builder.master("local[*]").appName("signalworks-tests")
    conf = conf.config("spark.sql.shuffle.partitions", "8").config("spark.sql.session.timeZone", "UTC")
    conf = conf.config("spark.ui.enabled", "false").config("spark.sql.adaptive.enabled", "true")
    session = conf.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        session = conf.config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared"))).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
