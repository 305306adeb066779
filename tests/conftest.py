import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lotwise.runtime.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from lotwise.runtime.session import build_session
from lotwise.warehouse import Warehouse
from tests import odd_tables
from tests.builders import session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("lotwise tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_data(spark, tmp_path_factory) -> str:
    return odd_tables.write_data_dir(
        odd_tables.build_dirty_tables(spark), tmp_path_factory.mktemp("dirty")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["direct", "distributed"])
def either_plan(request, spark) -> Iterator[None]:
    """Run a test with the default limits, then with low limits that force the distributed plans."""
    limits = {TASK_ROWS_SETTING: "5", BROADCAST_BYTES_SETTING: "0"}
    with session_settings(spark, limits if request.param == "distributed" else {}):
        yield
