"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""

from __future__ import annotations

import os

import pytest

from meterworks.operators.skew import GROUP_ROW_LIMIT
from meterworks.plans.workspace import Workspace
from meterworks.session import CHECKPOINT_DIR, build_session, settings_in_force
from tests import odd_rows

# The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to expose code that depends on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Vancouver",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("meterworks tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """Copy the small dataset and add edge-case rows to every table."""
    folder = str(tmp_path_factory.mktemp("odd"))
    odd_rows.copy_with_edge_cases(small_data, folder)
    return folder


@pytest.fixture
def space(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def tiny_group_limit(spark):
    """Lower the group row limit so that all but the smallest groups are treated as hot keys."""
    with settings_in_force(spark, {GROUP_ROW_LIMIT: "2"}):
        yield
