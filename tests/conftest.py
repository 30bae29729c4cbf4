"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from halfstar.session import build_session, get_local_settings
from tests import made_up


def get_sample_dir(name: str) -> str:
    """Return the path to a sample dataset, or fail the test with setup instructions if it is missing."""
    data_root = os.environ.get("TEST_DATA_DIR")
    if not data_root or not os.path.isdir(sample_dir := os.path.join(data_root, name)):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return sample_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session that retries failed tasks once. Results must not depend on its non-UTC time zone."""
    overrides = {
        "spark.master": "local[*,2]",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session(get_local_settings(8) | overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A sample dataset large enough to evaluate accuracy."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """A sample dataset with enough training examples of rare cases."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small tables with hot keys, duplicates and all kinds of dirty data."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory) -> str:
    """Tables with no valid training ratings."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("barren"), made_up.make_tables_without_training_data()
    )
