"""Countable scans and the per-login daily scan counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SCAN_ID = ["file_name", "line_no", "loaded_at"]


def countable(stored: DataFrame) -> DataFrame:
    """Stored scans inside the shift that are a real change of location."""
    return stored.filter(F.col("in_shift") & F.col("is_valid"))


def countable_moves(stored_box: DataFrame, stored_dest: DataFrame) -> DataFrame:
    """Countable scans of both kinds, login upper-cased, tagged 'box' or 'dest'."""
    cols = ["file_name", "line_no", "loaded_at", "lpn", "from_loc", "to_loc", "moved_at"]

    def tag(df: DataFrame, kind: str) -> DataFrame:
        return countable(df).select(F.lit(kind).alias("kind"), *cols,
                                    F.upper("username").alias("username"), "day")

    return tag(stored_box, "box").unionByName(tag(stored_dest, "dest"))


def moves_daily(stored: DataFrame) -> DataFrame:
    """Countable scans per upper-cased login and day, for every login.

    Logins differing only in case share a row. Partial aggregation runs before
    the shuffle, so a login holding a large share of all scans (a shared
    terminal) sends one row per task, not one per scan.
    """
    return (countable(stored).groupBy(F.upper("username").alias("username"), "day")
            .agg(F.count(F.lit(1)).alias("n")))
