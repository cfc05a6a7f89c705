"""Shared fixtures for the Spark session and the test warehouses."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelftag.session import start_session
from tests.warehouses import (
    make_model_tables,
    make_edge_case_tables,
    copy_with_shuffled_rows,
    write_warehouse,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short queries, which are fastest with only the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return start_session("shelftag tests", conf)


@pytest.fixture
def configure(spark) -> Iterator:
    """Override session configs for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def sample_warehouse_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small() -> str:
    return sample_warehouse_path("sf0.001")


@pytest.fixture(scope="session")
def small_reordered(small, tmp_path_factory) -> str:
    return copy_with_shuffled_rows(small, tmp_path_factory.mktemp("reordered"))


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return sample_warehouse_path("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), make_model_tables())


@pytest.fixture(params=["small", "odd", "empty"])
def source(request) -> str:
    """Parametrize a test over the sample, edge-case and empty warehouses."""
    return request.getfixturevalue(request.param)
