import os

import pytest

from mintmark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="mintmark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]
