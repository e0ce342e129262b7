import os
import uuid
from pathlib import Path

import pytest

from tallyhouse.operators.skew import MAX_ROWS_PER_KEY_CONF
from tallyhouse.session import get_session
from tests.awkward import EdgeCaseRowGenerator, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession, with a non-UTC time zone to verify that no result depends on it."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Let the many short-lived sessions share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_spark(request, spark):
    """Parametrize over the default session and one that treats keys with more than three rows as hot keys."""
    if request.param == "ordinary keys":
        return spark
    session = spark.newSession()
    session.conf.set(MAX_ROWS_PER_KEY_CONF, 3)
    return session


@pytest.fixture
def schema_name():
    """Return a catalog schema name that is unique to the test."""
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset large enough to put sketches in estimation mode and to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_tables():
    """Return the rows of the edge-case dataset, keyed by table name."""
    return EdgeCaseRowGenerator(1).tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_tables, tmp_path_factory):
    """Write the edge-case dataset and return its path."""
    return write_export(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, awkward_tables, tmp_path_factory):
    """Write a dataset of empty tables and return its path."""
    return write_export(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_tables, [])
    )
