import os
from pathlib import Path

import pytest

from mentionrank.session import build_session
from tests.awkward import make_edge_case_tables
from tests.helpers import LARGE_INPUT_SETTINGS, new_isolated_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a half-hour offset and DST, to catch time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # Lets the many short-lived sessions share their compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark):
    return new_isolated_session(spark, LARGE_INPUT_SETTINGS)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")
