import os
import tempfile

import pytest

from tillroll.session import local_session


@pytest.fixture(scope="session")
def spark():
    # A shared folder of its own for every run: streams would resume from an earlier run's.
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, app="tillroll-tests", extra={"spark.checkpoint.dir": shared})
    session.sparkContext.setCheckpointDir(shared)
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
