"""Shared pytest fixtures: the Spark session, test tables and fault injection."""

import itertools
import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.support import treated_as_large, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from both UTC and the business time zone, to expose any dependence on it."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "2g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=400m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a function that injects a single failure into Parquet writes to paths with the given suffix.

    The first ``after`` matching writes succeed. The ``damage`` callback simulates the effects of the partial write.
    """
    original_write = DataFrameWriter.parquet

    def inject_failure(path_suffix, after=0, damage=lambda: None):
        write_counter = itertools.count()

        def write_or_fail(writer, path):
            if path.endswith(path_suffix) and next(write_counter) == after:
                damage()
                raise InterruptedError("stopped by the test")
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_or_fail)

    return inject_failure
