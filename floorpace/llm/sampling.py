"""Samples of a table that are the same each time, drawn by a hash of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_limit(share: float) -> int:
    """The hash below which a share of all 64-bit hashes lies; even the smallest share has some."""
    return min(2**63 - 1, -2**63 + int(share * 2**64))


def drawn(share: float, *of) -> Column:
    """True for about that share of rows, told apart by the columns ``of``."""
    return F.xxhash64(*of) <= F.lit(hash_limit(share))
