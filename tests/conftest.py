import os
from pathlib import Path

import pytest

from creditloom.queries.book import LoanBook
from creditloom.runtime.session import build_session
from tests.rough_book import write_dirty_book


def pytest_addoption(parser):
    parser.addoption(
        "--book",
        help="folder under TEST_DATA_DIR on which queries are compared with their SQL, "
        "in place of a roughened copy of the smallest one",
    )
    parser.addoption(
        "--large",
        action="store_true",
        help="also run the full searches on the largest book",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "creditloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler (C2), which never pays off for the tests' many tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_book(small_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def rough_book(spark, rough_dir) -> LoanBook:
    return LoanBook(spark, rough_dir)
