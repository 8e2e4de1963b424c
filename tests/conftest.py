from __future__ import annotations

import os
from pathlib import Path

import pytest

from gustline import run_daily
from gustline.operators.timeline import SKEWED_DAY_SETTING
from gustline.session import local_session
from gustline.sources.folders import SharedPath
from tests.odd_tables import build_edge_case_tables
from tests.tables import write_tables


def pytest_collection_modifyitems(items) -> None:
    """Mark tests that run the full pipeline or read the sample data as slow."""
    for item in items:
        if {"run", "feed_and_run", "data_root"} & set(item.fixturenames):
            item.add_marker(pytest.mark.slow)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, to catch time-zone-dependent results."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A task may fail once and is then retried, as on a cluster.
        "spark.master": "local[4,2]",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
        # On small test data, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
        ),
    }
    return local_session(4, settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path)


@pytest.fixture
def landing(tmp_path) -> Path:
    # Spaces and URL escapes in the path must not leak into the lineage columns.
    return tmp_path / "landing zone+%20"


@pytest.fixture
def run(spark, tmp_path, landing):
    """Return a function that runs the daily pipeline on `landing`."""
    return lambda **options: run_daily(
        spark, str(landing), str(tmp_path / "tables"), **options
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole days", "sliced days"])
def either_layout(request, configure):
    """Run a test twice: once with the default layout and once with skew handling forced on."""
    if request.param == "sliced days":
        configure(SKEWED_DAY_SETTING, 0)
