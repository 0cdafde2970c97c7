from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallymill.session import build_session, override_conf
from tallymill.sources.catalog import create_work_database
from tallymill.sources.store import Store
from tests.odd_rows import EDGE_CASE_ROWS, write_datasets
from tests.random_rows import random_rows
from tests.support import LARGE_DATA_SETTINGS, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = SparkSession.getActiveSession() or build_session(
        "tallymill tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, so compilation dominates runtime and job history fills the heap.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            # Results must not depend on the time zone, so use one with daylight saving and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    with override_conf(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def random_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(tmp_path_factory.mktemp("random"), random_rows(seed=1))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample datasets with Spark's default plans, or the edge-case datasets with large-data plans."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    request.getfixturevalue("large_data_plans")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_work_database(spark)
