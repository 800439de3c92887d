"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest

from datasets import data_root
from linemill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(app_name="linemill-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoint")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")
