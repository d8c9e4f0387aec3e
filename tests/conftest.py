import os
from pathlib import Path

import pytest

from cartlake.operators.sequences import CHUNK_ROWS_OPTION
from cartlake.session import build_session
from cartlake.settings import Settings
from cartlake.sources.lake import Lake
from tests.builders import write_export
from tests.odd_shop import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        # A 45-minute offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("cartlake tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_option(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_values = {}

    def override_option(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def short_stretches(set_option):
    """Lower the chunk size so that keys with a dozen rows are treated as hot keys."""
    set_option(CHUNK_ROWS_OPTION, 3)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, Settings(root=str(tmp_path / "lake")))


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_export(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
