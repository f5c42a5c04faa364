"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_dataset
from tidytill.session import build_session
from tidytill.sources.tables import SMALL_TABLE_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with a large UTC offset to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def _finished_cases():
    return {}


@pytest.fixture
def together(request, _finished_cases):
    """Run all selected cases of a parametrized test concurrently, since one small job leaves most cores idle.

    The check function is called with each case's parameters. Each case still passes or fails independently.
    """

    def run_concurrently(check) -> None:
        if request.node not in _finished_cases:
            with ThreadPoolExecutor(6) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        _finished_cases[case] = pool.submit(
                            check, **case.callspec.params
                        )
        _finished_cases[request.node].result()

    return run_concurrently


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table query plans by disabling small-table handling, auto-broadcast and partition coalescing."""
    configure(
        {
            SMALL_TABLE_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
