"""Word tokens and hashed shingles as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once for a row.

    Spark would otherwise compute it anew for every element where ``then`` uses
    it inside another lambda.
    """
    return F.element_at(F.transform(F.array(value), then), 1)


def words(text: Column) -> Column:
    """Lower-cased words (runs of letters and digits); NULL or a text without any gives an empty array."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != "")


def windows(hashes: Column, width: int) -> Column:
    """One hash for every run of ``width`` values, in order; fewer values than that make one run."""
    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(1)))
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, width))))

    return let(hashes, runs)


def shingles(text: Column, width: int = 5) -> Column:
    """Hashes of every run of ``width`` words of a text."""
    return windows(F.transform(words(text), lambda w: F.xxhash64(w)), width)
