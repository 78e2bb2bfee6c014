import os
import tempfile

import pytest

from keyflow.session import build_session, ensure_checkpoint_dir


def data_dir(scale: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or odd (nulls, copies, repeated keys)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8, app="keyflow-tests")
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="keyflow-ckpt-"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="keyflow-test-")
