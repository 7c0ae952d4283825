"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_chain import build_edge_case_tables, write_tables
from tests.support import day
from tillcast.session import build_session


def get_generated_data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_chain():
    """Generated dataset with 10,000 sales rows."""
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_chain():
    """Generated dataset with 100,000 sales rows, enough to measure model accuracy."""
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_chain(spark, tmp_path_factory):
    """Dataset with nulls, duplicates, late-arriving rows, orphan keys, degenerate segments and malformed uploads."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def young_chain(spark, tmp_path_factory):
    """Dataset with under eight weeks of sales, so every row is held out and there is no training data."""
    tables = build_edge_case_tables()
    tables["daily_sales"] = [row for row in tables["daily_sales"] if row[1] < day(20)]
    return write_tables(tmp_path_factory.mktemp("young"), tables)


@pytest.fixture(scope="session")
def empty_chain(spark, tmp_path_factory):
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
