import os
from pathlib import Path

import pytest

from tallymill.core.session import build_session
from tallymill.core.settings import overridden
from tallymill.sources.datasets import SCHEMAS
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.spark import LOW_THRESHOLDS
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def low_limits(spark):
    with overridden(spark, LOW_THRESHOLDS):
        yield


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Provide sample tables with default settings, then skewed, dirty ones with low thresholds."""
    if request.param == "awkward":
        request.getfixturevalue("low_limits")
    return request.getfixturevalue(f"{request.param}_folder")
