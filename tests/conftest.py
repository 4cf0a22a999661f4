import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import write_tables
from wearline.__main__ import SPARK_SETTINGS


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with small Arrow batches and a time zone whose DST gap falls within the test data."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory for a scale factor with several engines per dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small, handcrafted edge-case tables to a temporary directory and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_edge_case_tables()
    )
