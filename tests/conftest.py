"""A local Spark session, and the sample tables in Spark and in DuckDB."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pantrylens.queries.index import all_queries
from pantrylens.session import build_session
from tests.support import connect_duckdb


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
    }
    session = build_session("pantrylens-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Gives the result of a query on the sample tables.

    One small query leaves most cores idle, so those that the module's selected tests are named
    after are run ahead, a few at a time.
    """

    def run(query):
        result = query(spark, data_dir)
        return spark.createDataFrame(result.toArrow(), result.schema)

    queries = all_queries()
    tests = [
        item.name for item in request.session.items if item.module is request.module
    ]
    names = [re.sub(r".*\[|\]|^test_", "", name) for name in tests]
    with ThreadPoolExecutor(4) as pool:
        runs = {
            name: pool.submit(run, queries[name]) for name in names if name in queries
        }
        yield lambda query: runs[query.__name__].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def at(tmp_path):
    """Gives the location of a name inside the test's own folder."""
    return lambda name: str(tmp_path / name)
