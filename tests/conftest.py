import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from barcast.schemas import INPUT_TABLES
from barcast.session import build_session
from barcast.sources.tables import load
from tests import odd_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in the exchange's time zone, so DST transitions expose any dependence on that zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.TABLES.items():
        write_table(data_dir / f"{name}.parquet", INPUT_TABLES[name], rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_dir: str) -> Callable[[str], DataFrame]:
    """Return a function that loads an edge-case table by name."""
    return partial(load, spark, odd_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_TABLES.items():
        write_table(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
