import os

import pytest

from quayside.session import HOT_KEY_ROWS, SMALL_TABLE_BYTES, start_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    conf = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = start_session("quayside-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths by disabling broadcast joins and lowering the salting threshold."""
    conf = {
        SMALL_TABLE_BYTES: 0,
        HOT_KEY_ROWS: 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory containing the synthetic edge-case raw tables as Parquet."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_parquet(awkward.make_tables(), data_dir)
    return str(data_dir)


@pytest.fixture
def raw_dir(tmp_path):
    """Per-test directory containing the edge-case tables as delimited text, safe to modify or corrupt."""
    data_dir = tmp_path / "raw"
    awkward.write_deliveries(awkward.make_tables(), data_dir)
    return data_dir
