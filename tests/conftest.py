import os
import tempfile

import pytest

from cardlake.session import build_session
from cardlake.sources.tables import load_feeds


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="cardlake-test-"),
        "spark.driver.memory": "4g",
    })
    yield session


@pytest.fixture(scope="session")
def feeds_small(spark):
    return load_feeds(spark, data_dir("sf0.001"))


@pytest.fixture(scope="session")
def feeds_odd(spark):
    return load_feeds(spark, data_dir("odd"))


@pytest.fixture(scope="session")
def feeds_mid(spark):
    return load_feeds(spark, data_dir("sf0.01"))
