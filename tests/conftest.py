import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tapeloom.session import build_session
from tests.support.odd_tables import EdgeCaseTableGenerator
from tests.support.running import CLUSTER_LIKE_CONF, changed_settings
from tests.support.tables import write_tables

# Spark's threads compete for the CPU, so Hypothesis timing checks are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A zone with daylight saving exposes jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the folder of the sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write a full set of small tables with many edge-case rows and return their folder."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).all()
    )


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes the given rows as input tables and returns their folder."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_on_a_cluster(spark):
    with changed_settings(spark, CLUSTER_LIKE_CONF):
        yield
