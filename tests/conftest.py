"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from footfall.operators import ordered
from footfall.runtime.session import overridden
from footfall.sources.tables import SCHEMAS
from tests.awkward import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a DST time zone and the Turkish locale's casing and number formats.

    Results must not depend on time zone or locale, so every test runs under these settings.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Duser.language=tr -Duser.country=TR")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def tiny_pieces(monkeypatch) -> None:
    """Lower the thresholds so that even a few dozen rows are partitioned like a large table."""
    monkeypatch.setattr(ordered, "MIN_PIECE_ROWS", 4)
    monkeypatch.setattr(ordered, "SAMPLES_PER_PIECE", 3)
    monkeypatch.setattr(ordered, "MAX_UNCUT_TOTAL_ROWS", 0)


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides a session setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            overridden(spark, {name: str(value)})
        )
