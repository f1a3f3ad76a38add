"""Shared fixtures: a local SparkSession and the test data directories."""

import os
from contextlib import contextmanager

import pytest

from rootline import build_session
from rootline.plans import settings
from tests import messy_tables

# Force small inputs to use the query plans intended for large, skewed data.
LARGE_DATA_SETTINGS = {
    settings.BROADCAST_BYTES: "2000",
    settings.HOT_KEY_ROWS: "10",
    "spark.sql.autoBroadcastJoinThreshold": "0",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


def pytest_collection_modifyitems(config, items):
    """Deselect the exhaustive tests, which rerun all queries, unless EXHAUSTIVE_TESTS is set."""
    if not os.environ.get("EXHAUSTIVE_TESTS"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("exhaustive")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("exhaustive")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rootline tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@contextmanager
def session_settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def large_data_plans(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "shuffled" else {}
    ):
        yield


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return messy_tables.write_tables(
        tmp_path_factory.mktemp("messy"), messy_tables.make_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return messy_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
