import os
from contextlib import closing
from pathlib import Path

import pytest

from tablewright.runtime import get_session
from tests import odd_rows
from tests.plain import StoredModel
from tests.support import Results, make_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "tablewright-tests",
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Path to the small dataset, preferring the variant with extra nulls and duplicates if available."""
    dirty_dir = data_root / "odd"
    return str(dirty_dir if dirty_dir.is_dir() else data_root / "sf0.01")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    tables = {builder.__name__: builder() for builder in odd_rows.BUILDERS}
    return make_data_dir(data_dir, tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> str:
    tables = {builder.__name__: [] for builder in odd_rows.BUILDERS}
    return make_data_dir(data_dir, tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Data directory, parametrized over the provided tables, synthetic edge-case tables and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def stored_model(data_dir) -> StoredModel:
    return StoredModel(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, any_dir, tmp_path_factory):
    """Results of running the test module's ``QUERIES`` against ``any_dir``."""
    with closing(
        Results(
            spark, any_dir, tmp_path_factory.mktemp("outputs"), request.module.QUERIES
        )
    ) as query_results:
        yield query_results
