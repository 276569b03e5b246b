import os
import tempfile

import pytest

from cartlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartlens-tests-")
    session = build_session("local[8]", app_name="cartlens-tests", shuffle_partitions=8,
                            warehouse=os.path.join(scratch, "warehouse"),
                            checkpoints=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
