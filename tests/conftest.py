"""Shared fixtures. ``TEST_DATA_DIR`` sets the sample data directory and ``TEST_SCALE`` selects the scale factor."""

import os
from pathlib import Path

import pytest

from minespark import limits
from minespark.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # One session runs thousands of small queries, so enlarge the JVM code cache and retain few query plans.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("minespark-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01"))
    )


@pytest.fixture
def configure(spark):
    """Override a ``Limit`` or Spark setting for one test, e.g. to exercise a large-data code path on small data."""
    original_values = {}

    def set_value(setting: limits.Limit | str, value) -> None:
        key = setting.setting if isinstance(setting, limits.Limit) else setting
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_value
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_large_data(configure):
    """Force the large-data code paths: salt every key with more than a few rows and tile all but the smallest groups."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(limits.SKEW_CHECK_BYTES, 0)
    configure(limits.HOT_KEY_ROWS, 4)
    configure(limits.SHORT_GROUP_ROWS, 3)


@pytest.fixture(params=["as small data", "as large data"])
def either_route(request):
    if request.param == "as large data":
        request.getfixturevalue("as_large_data")
