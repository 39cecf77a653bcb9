"""Joins against lookup tables with a checked broadcast.

Dimension tables (workers, aliases, schedule, staff) grow with the business,
not with the scan volume, but nothing guarantees a bound. A side is broadcast
only after its row count has been checked against ``rules.broadcast_max_rows``;
above it the join is left to a shuffle join, which AQE may still re-plan.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorpace.settings import DEFAULT_RULES, Rules

# Recent size checks by logical plan, so jobs built one after another over the
# same lookup tables count them once. Entries expire so a table that grows
# is checked again.
_CHECKED: dict[tuple[int, int], tuple[float, bool]] = {}
CHECK_TTL_SECONDS = 300.0


def fits_broadcast(df: DataFrame, rules: Rules = DEFAULT_RULES) -> bool:
    """True when the DataFrame holds at most ``broadcast_max_rows`` rows.

    The check reads at most one row past the bound.
    """
    key = (df.semanticHash(), rules.broadcast_max_rows)
    now = time.monotonic()
    hit = _CHECKED.get(key)
    if hit is not None and now - hit[0] < CHECK_TTL_SECONDS:
        return hit[1]
    ok = df.limit(rules.broadcast_max_rows + 1).count() <= rules.broadcast_max_rows
    _CHECKED[key] = (now, ok)
    return ok


def small_side(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mark a lookup side for broadcast when its checked size allows it."""
    return F.broadcast(df) if fits_broadcast(df, rules) else df


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Join a large DataFrame to a stored lookup table, broadcast only if it is small.

    Use it for sides read from storage, whose size check is a cheap scan.
    """
    return big.join(small_side(small, rules), on, how)


def derived_join(left: DataFrame, right: DataFrame, on, how: str = "left") -> DataFrame:
    """Join to a side computed in the same plan (an aggregate, a report).

    Counting such a side up front would run its whole plan twice, so the size
    check is left to adaptive execution: once the side's shuffle output exists,
    AQE switches to a broadcast join if it is under the broadcast threshold and
    keeps the shuffle join otherwise.
    """
    return left.join(right, on, how)
