"""The command-line runner lists folder-level jobs and writes a job's result."""

import pyspark.sql

from floorpace.__main__ import available


def test_lists_only_folder_level_jobs():
    jobs = available()
    assert "daily_productivity" in jobs and "weekly_productivity" in jobs
    # Jobs that need parameters beyond the folder are not offered.
    assert "recent_activity" not in jobs and "purge_history" not in jobs
