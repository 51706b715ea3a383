import os
import time

import pytest
from pyspark.sql import SparkSession


# Collected timestamps are converted in the Python process's zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    """Folder holding the test tables (sf0.001, sf0.01, sf0.1 and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(scratch / "shared"))
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{data_dir()}/sf0.001"
