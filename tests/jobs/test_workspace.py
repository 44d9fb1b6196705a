from pathlib import Path

import pytest

from lakesmelt.jobs.workspace import Workspace
from tests.support import frame, read_table_rows


@pytest.mark.parametrize("folders", [("debit/", "credit/2024/12/", "missing/"), ()])
def test_lands_only_files_under_feed_source_paths(spark, data_dir, folders):
    workspace = Workspace(spark, data_dir)
    workspace.land_feeds(frame(spark, "source_path string", *folders, None))
    root = Path(workspace.lake.landing.path)
    landed_paths = {
        str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()
    }
    archived_paths = (
        row["file_path"] for row in read_table_rows(data_dir, "landing_files")
    )
    assert landed_paths == {path for path in archived_paths if path.startswith(folders)}
