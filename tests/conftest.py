"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from aidlens.session import build_session

RAW_TABLES = ("china_projects", "oecd_flows", "crs_sector_flows", "governance_wide", "wdi_wide", "freedom_scores")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aidlens-test-")
    session = build_session(
        "local[8]",
        "aidlens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": scratch + "/shared",
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": scratch + "/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")
