"""Shared fixtures: one local session for the whole run, and the folder of
test tables taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from scriptorium.session import build_session
    scratch = tempfile.mkdtemp(prefix="scriptorium-tests-")
    s = build_session("local[8]", app_name="scriptorium-tests", shuffle_partitions=8,
                      **{"spark.checkpoint.dir": f"{scratch}/checkpoints",
                         "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
