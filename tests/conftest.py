import os
import sys
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(sf: str) -> str:
    """Folder of landed tables at one scale; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from thermowatch.session import build_session
    s = build_session("local[4]", app_name="thermowatch-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    jdir = s.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined() and not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thermowatch-test-"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
