"""Shared fixtures: one local Spark session and the sample-table folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from siteledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir()
            or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="siteledger-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's shared checkpoint folder."""
    from siteledger.session import workspace_dir
    return workspace_dir(spark, "test")
