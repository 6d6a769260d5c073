"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from fieldseries.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with daylight saving, so every test also checks time zone independence.
    conf = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fieldseries-tests", "local[*, 2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    """Path to a dataset with a few stations and sites."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Path to a dataset with a few dozen stations and sites, covering most kinds of data quality issue."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Path to the edge-case tables generated by the test suite."""
    return write_edge_case_tables(spark, str(tmp_path_factory.mktemp("odd")))
