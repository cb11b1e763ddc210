from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimgate.storage import Location
from tests import extracts
from tests.running import tiny_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Days and hours are defined in UTC. A time zone with a half-hour offset exposes any use of local time.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def session_settings(spark):
    """Override Spark session config for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def crash_at_move(monkeypatch):
    """Inject a one-time failure into the n-th subsequent move of a path that contains a given substring."""

    def inject_failure(move_number: int, containing: str) -> None:
        original_move = Location.move_to
        remaining = [move_number]

        def failing_move(self, target):
            remaining[0] -= containing in self.path
            if not remaining[0]:
                monkeypatch.setattr(Location, "move_to", original_move)
                raise OSError("crash made up for the test")
            original_move(self, target)

        monkeypatch.setattr(Location, "move_to", failing_move)

    return inject_failure


@pytest.fixture(scope="session")
def sample() -> str:
    """An extract of realistic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample extract sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_files(tmp_path_factory) -> str:
    return extracts.write(
        tmp_path_factory.mktemp("awkward"), **extracts.make_edge_case_tables()
    )


@pytest.fixture
def small_blocks():
    with tiny_limits():
        yield


@pytest.fixture
def awkward(awkward_files, small_blocks) -> str:
    """A small extract of edge cases: ties, boundary values, nulls, malformed bytes and hot keys."""
    return awkward_files


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """An extract that contains only the contracts."""
    return extracts.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
