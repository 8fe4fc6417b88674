"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from chainring.session import build_session
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    """Spark session in a time zone far from UTC, to expose time zone dependencies. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        # Tests run many short plans, for which the JVM's optimising compiler costs more than it gains.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so shuffle partitions stay separate, as they would on a large dataset."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of realistic tables covering about 240 rides."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Directory of realistic tables covering about 24 rides."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory of small synthetic tables covering edge cases."""
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture
def out(tmp_path) -> str:
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "out")
