"""Tests for materializing intermediate results in shared scratch storage and cleaning them up."""

from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from lakesmelt import ConfigError
from lakesmelt.scratch import (
    MAX_BROADCAST_SETTING,
    fits_broadcast,
    materialized,
    scratch_folder,
    scratch_scope,
)
from lakesmelt.session import session_settings


def get_scratch_dir(materialized_result):
    return Path(urlparse(materialized_result.rows.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_directories(spark):
    preexisting_dir = get_scratch_dir(materialized(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_scratch_dir(materialized(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert preexisting_dir.exists() and not scoped_dir.exists()


def test_fits_broadcast_checks_byte_and_row_limits(spark):
    small_result = materialized(spark.range(3))
    assert fits_broadcast(small_result)
    assert not fits_broadcast(materialized(spark.range(10**6).selectExpr("1 AS same")))
    with session_settings(spark, {MAX_BROADCAST_SETTING: "100"}):
        assert not fits_broadcast(small_result)


def test_cluster_without_checkpoint_dir_raises_config_error():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "rows")
