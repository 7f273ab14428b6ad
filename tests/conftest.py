import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
# Python workers import the library and test helpers (such as fake transports) too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(ROOT), str(ROOT / "tests")] + ([os.environ["PYTHONPATH"]] if os.environ.get("PYTHONPATH") else [])
)

from refpay.session import build_session


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="refpay-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")
