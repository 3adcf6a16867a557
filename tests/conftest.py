"""Shared fixtures: one local Spark session, and the test table folders named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.session import build_session, ensure_checkpoint_dir


def data_dir(name: str) -> str:
    """A folder of test tables under ``TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("marketlens-tests", master="local[8]", shuffle_partitions=8)
    # Tests run on one machine: only where the session names no shared checkpoint folder, use a local one.
    ensure_checkpoint_dir(session, os.path.join(tempfile.mkdtemp(prefix="marketlens-tests-"), "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
