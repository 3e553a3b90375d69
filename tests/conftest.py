import pytest
from pyspark.sql import SparkSession

from slotcast.jobs.workspace import Workspace
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with daylight saving, which must not affect wall-clock times."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("slotcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """The smallest generated dataset, with edge-case rows added to every table."""
    return copy_with_edge_case_rows(
        get_data_dir("sf0.001"), tmp_path_factory.mktemp("data")
    )


@pytest.fixture(scope="session")
def many_queues_dir():
    """A dataset with enough queues to test differences between them."""
    return get_data_dir("sf0.01")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
