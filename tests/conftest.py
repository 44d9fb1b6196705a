"""Shared pytest fixtures."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakesmelt import Lake
from lakesmelt.operators.skew import MIN_ROWS_SETTING
from lakesmelt.session import session_settings
from tests.odd_rows import write_edge_case_sample
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample of the source tables, plus edge-case rows and files."""
    return write_edge_case_sample(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path, landing: Path) -> Lake:
    return Lake(
        spark, tmp_path / "lake", landing, prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def large_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate large-scale execution by lowering the skew threshold and disabling broadcasts."""
    settings = {
        MIN_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield
