import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

INPUT_TABLES = ["box_scans", "dest_scans", "shift_log", "workers", "name_aliases",
                "work_schedule", "staff", "review_edits", "pool_edits", "note_edits",
                "worker_changes", "staff_changes", "upload_events"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
