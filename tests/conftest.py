"""Shared fixtures: a local session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from patentlens.session import build_session
    s = build_session("local[4]", 4, extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="patentlens-test-ckpt-"),
        "spark.driver.memory": "8g",
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")
