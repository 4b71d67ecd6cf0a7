import os
from pathlib import Path

import pytest

from tallyhouse.sources.store import TableStore
from tests.awkward_tables import generate_edge_case_tables
from tests.support import start_spark, write_tables


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    """Return the active SparkSession. Module-scoped because some test modules replace it with their own session."""
    return start_spark(tmp_path_factory.getbasetemp())


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
