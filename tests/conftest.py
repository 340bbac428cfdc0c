import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from pharmalake.plans.lake import Lake
from pharmalake.session import build_session
from tests.comparison import connect
from tests.rough_tables import write_fuzzed_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("pharmalake tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the small dataset, adding duplicate, incomplete, scrambled and truncated rows, and return its path."""
    output_dir = str(tmp_path_factory.mktemp("rough"))
    write_fuzzed_copy(small_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def rough_database(rough_dir: str) -> duckdb.DuckDBPyConnection:
    return connect(rough_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    """Return a Lake with empty data and warehouse directories."""
    return Lake(spark, str(tmp_path / "data"), str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_partitions(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling automatic broadcast joins and lowering file and partition split thresholds."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.files.openCostInBytes": "0",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
