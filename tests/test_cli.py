"""Tests for the CLI using the example configs. The card numbers are synthetic test data."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from lakesmelt import cli
from tests.odd_rows import HEADER
from tests.support import assert_rows_equal, write_files

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
CREDIT_LINES = [
    "1,4000000000000002,2025-01-02 10:00:00,10.00, usd,",
    "1,4000000000000002,2025-01-02 10:00:00,10.00, usd,",
    "2,4000000000000010,2025-01-02 11:00:00,20.00,USD,",
    "3,4000000000000028,2025-01-02 12:00:00,N/A,USD,",
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def in_lake(lake, landing):
    write_files(
        landing, {"credit/2025/01/02/credit_1.csv": "\n".join([HEADER, *CREDIT_LINES])}
    )
    return ["--lake", lake.root.uri, "--landing", str(landing), "--prefix", lake.prefix]


def test_example_chain_runs_end_to_end(lake, in_lake, tmp_path):
    pytest.importorskip("yaml")
    config_paths = {
        layer: next(EXAMPLES_DIR.glob(f"{layer}_*"))
        for layer in ("bronze", "silver", "gold")
    }
    tasks = [f"{layer}={path}" for layer, path in config_paths.items()]
    options = [
        "--today",
        "2025-01-03",
        "--run-id",
        "r1",
        "--var",
        f"export_folder={tmp_path}",
    ]
    assert cli.main(["validate", *map(str, config_paths.values())]) == 0
    assert cli.main(["chain", *tasks, *in_lake, *options]) == 0

    assert_rows_equal(
        lake.read("lake.gold.daily_credits"), [(date(2025, 1, 2), "USD", 2, 30, 15.0)]
    )
    assert (tmp_path / "r1" / "_SUCCESS").exists()
    messages = [row.code_message for row in lake.read(lake.system.code_logs).collect()]
    assert "Land credit files wrote 4 rows." in messages


def test_load_files_with_example_file_config(lake, in_lake):
    config_args = [
        "--config-csv",
        str(EXAMPLES_DIR / "file_config.csv"),
        "--var",
        "catalog=dev",
    ]
    assert cli.main(["load-files", "payments", *config_args, *in_lake]) == 0
    assert cli.main(["compact", "dev.bronze.credit_landed", *in_lake]) == 0
    assert lake.read("dev.bronze.credit_landed").count() == 4


@pytest.mark.parametrize(("manual_path", "status"), [("in/b", 0), ("IN\\a/", 1)])
def test_release_gate_sets_exit_status(tmp_path, manual_path, status):
    write_files(
        tmp_path, {"e.csv": "SourcePath\nin/a", "m.csv": f"SourcePath\n{manual_path}"}
    )
    files = [str(tmp_path / "e.csv"), str(tmp_path / "m.csv")]
    assert cli.main(["release-gate", "--env", "dev", *files]) == status


def test_package_runs_as_module():
    result = subprocess.run(
        [sys.executable, "-m", "lakesmelt", "jobs"],
        env=os.environ | {"PYTHONPATH": str(EXAMPLES_DIR.parent)},
        capture_output=True,
        check=True,
        text=True,
    )
    assert "gold.top_merchants: " in result.stdout
