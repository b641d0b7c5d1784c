import os
import tempfile
from pathlib import Path

import pytest

from ferroflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app="ferroflow-tests", shuffle_partitions=8)
    # Tests run locally; a private checkpoint folder is set only where the session names none.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ferroflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ferroflow-test-")
