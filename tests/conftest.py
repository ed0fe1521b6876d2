"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from offerscope.operators.sizes import (
    BROADCAST_LIMIT_SETTING,
    SMALL_INPUT_LIMIT_SETTING,
)
from offerscope.session import build_session, temporary_settings
from tests import awkward

# Force small test inputs through the large-input code paths.
LARGE_INPUT_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    SMALL_INPUT_LIMIT_SETTING: "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.getbasetemp() / "spark"
    conf = {
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler: its overhead outweighs the gain on many tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("offerscope-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("awkward"))
    awkward.write_input_tables(spark, path)
    return path


@pytest.fixture(params=["data_dir", "awkward_dir"])
def either_dir(request):
    """Parametrize a test over the sample dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
