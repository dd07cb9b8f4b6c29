import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from histmart.runtime import ROWS_PER_TASK, SMALL_TABLE_BYTES
from histmart.sources.landing import Landing
from histmart.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the session time zone, so use one with a UTC offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


@pytest.fixture(params=[1_000_000, 12], ids=["whole keys", "split keys"])
def any_task_size(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test once with no hot keys, and once treating every key with more than 12 rows as hot."""
    with setting(spark, ROWS_PER_TASK, request.param), setting(
        spark, SMALL_TABLE_BYTES, 0
    ):
        yield


@pytest.fixture
def landing(spark: SparkSession, tmp_path) -> Landing:
    return Landing(spark, f"{tmp_path}/landing")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")
