import os

import pytest

from starforge.session import start_session
from tests.awkward_records import generate_dirty_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark():
    # Allow one task retry, as a cluster would, so that tests can inject task failures.
    session = start_session("local[*,2]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root folder of the sample tables, which has one subfolder per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
