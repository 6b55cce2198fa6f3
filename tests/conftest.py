"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from cardrisk.operators import joins
from cardrisk.operators.groups import MIN_HEAVY_ROWS_SETTING
from cardrisk.session import create_session
from cardrisk.sources.lookups import BUCKET_ROWS_SETTING
from tests.awkward_data import make_edge_case_tables, write_tables
from tests.large_tables import ROWS_PER_TASK


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # The tests run many tiny jobs, which are faster with the JVM's C1 compiler and a small page size.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """A session that forces the large-table code paths on small data: skewed-group splitting and shuffle joins."""
    session = spark.newSession()
    session.conf.set(MIN_HEAVY_ROWS_SETTING, "8")
    session.conf.set(BUCKET_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffling_spark(spark, monkeypatch) -> SparkSession:
    """A session with auto-broadcast disabled and lookup join tasks sized at a few hundred rows."""
    monkeypatch.setattr(joins, "_LOOKUP_TASK_ROWS", ROWS_PER_TASK)
    session = spark.newSession()
    session.conf.set(MIN_HEAVY_ROWS_SETTING, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
