"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from cohortlab import runtime
from cohortlab.session import build_session
from cohortlab.sources.sinks import OutputFolder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset and daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    """Path to a dataset of about 200 respondents."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    """Path to a dataset of about 2,000 respondents, large enough to measure held-out accuracy."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    return str(
        write_edge_case_tables(
            Path(small_tables), tmp_path_factory.mktemp("odd_tables")
        )
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Set the broadcast row threshold to zero to force jobs onto their large-data code paths."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def output(tmp_path):
    return OutputFolder(str(tmp_path / "output"))


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture checkpointed DataFrames so tests can inspect their plans, since checkpointing truncates lineage."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    return captured_dfs
