"""Tests for the config-driven file loader. Corrupt files are synthetic test data."""

import gzip
import random

import pytest

from lakesmelt import Table
from lakesmelt.plans.file_config import CONFIG_SCHEMA, upsert_file_config
from lakesmelt.session import create_local_df
from tests.support import assert_rows_equal

FEED_CONFIG = {
    "config_id": "f1",
    "lob": "retail",
    "category": "pay",
    "subcategory": "credit",
    "file_pattern": "*.csv*",
    "source_path": "in/",
    "file_format": "delimited",
    "has_header": True,
    "dest_catalog": "lake",
    "dest_schema": "bronze",
    "dest_table": "t",
    "is_active": True,
}


def read_bronze_keys(lake):
    return sorted(row.k for row in lake.read("lake.bronze.t").collect())


def test_upsert_preserves_config_ids_and_rejects_incomplete_rows(spark, lake):
    rows = [
        FEED_CONFIG | {"row_no": 2},
        FEED_CONFIG | {"row_no": 3, "lob": "risk"},
        {"row_no": 4, "lob": "x"},
    ]
    uploads_df = create_local_df(spark, rows, f"row_no bigint, {CONFIG_SCHEMA}").drop(
        "config_id"
    )
    first_result = upsert_file_config(lake, uploads_df)
    config_ids = {row.config_id for row in first_result.rows.collect()}
    assert len(config_ids) == 2 and [
        row.row_no for row in first_result.rejected.collect()
    ] == [4]
    updated_df = upsert_file_config(lake, uploads_df).rows
    assert_rows_equal(
        updated_df.select("config_id", "action"),
        [(config_id, "updated") for config_id in config_ids],
    )
