import os
import tempfile

import pytest

from brecha.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "brecha-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster setting; only then use a fresh local folder.
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="brecha-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_root(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="brecha-test-")
